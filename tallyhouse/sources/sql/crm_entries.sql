-- The organisations with their status label and their valid dates.
-- uses: crm_organisations
SELECT *,
       CASE WHEN status_code IN ('746', '755', '763') THEN 'ACTIF'
            WHEN status_code IN ('747', '748', '751') THEN 'INACTIF'
            WHEN status_code IN ('749', '750') THEN 'TEST' END AS status_label,
       TRY_CAST(regexp_extract(signature, '^\d{4}-\d\d-\d\d') AS DATE) AS signed_on,
       TRY_CAST(regexp_extract(golive, '^\d{4}-\d\d-\d\d') AS DATE) AS live_on,
       TRY_CAST(regexp_extract(contract_end, '^\d{4}-\d\d-\d\d') AS DATE) AS ends_on,
       TRY_CAST(regexp_extract(churn, '^\d{4}-\d\d-\d\d') AS DATE) AS churned_on
FROM crm_organisations
