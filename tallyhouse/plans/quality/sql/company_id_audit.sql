-- uses: crm_organisations
SELECT source,
       CASE WHEN value IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(value, '[0-9a-fA-F]{24}') THEN 'malformed'
            WHEN value IN (SELECT _id FROM societies) THEN 'matched'
            WHEN lower(value) IN (SELECT _id FROM societies) THEN 'wrong_case'
            ELSE 'unknown' END AS verdict,
       count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM (
    SELECT 'bills' AS source, societyId AS value FROM bills
    UNION ALL SELECT 'billings', companyId FROM billings
    UNION ALL SELECT 'crm', societyId FROM crm_organisations
)
GROUP BY source, verdict
