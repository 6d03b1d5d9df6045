-- uses: company_facts
SELECT societyId, name, societyName FROM company_facts
