-- uses: fiscal_consumption, company_base, crm_portfolio
SELECT f.* RENAME (societyName AS societyName_x),
       b.* EXCLUDE (societyId) RENAME (societyName AS societyName_y),
       p.* EXCLUDE (societyId)
FROM fiscal_consumption f
LEFT JOIN company_base b ON b.societyId = f.societyId
LEFT JOIN crm_portfolio p ON p.societyId = f.societyId
