-- uses: crm_portfolio
SELECT _id AS societyId, name AS societyName_x, status, societyName AS societyName_y, company_status, account
FROM societies LEFT JOIN crm_portfolio p ON p.societyId = _id
