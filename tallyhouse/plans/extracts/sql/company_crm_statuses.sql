-- uses: companies_with_crm
SELECT societyId, status, company_status, account FROM companies_with_crm
