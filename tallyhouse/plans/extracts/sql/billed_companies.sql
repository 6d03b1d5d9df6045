-- uses: counted_bills, company_facts
SELECT societyId, societyName FROM company_facts SEMI JOIN counted_bills USING (societyId)
