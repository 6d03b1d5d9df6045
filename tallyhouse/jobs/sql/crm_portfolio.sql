-- uses: crm_entries
SELECT name AS societyName, societyId, coalesce(status_label, status_code) AS company_status,
       left(golive, 10) AS company_golive, signature, contract_end AS fin_contrat, award AS awarde,
       account, churn
FROM crm_entries
