-- Every object in the data array of a readable CRM page, with its fields as text.
WITH pages AS (
    SELECT page_id, (CASE WHEN json_valid(body) THEN body END)::JSON -> '$.data' AS data
    FROM crm_pages
), entries AS (
    SELECT page_id,
           (generate_subscripts(data -> '$[*]', 1) - 1)::INT AS position,
           unnest(data -> '$[*]') AS entry
    FROM pages
    WHERE json_type(data) = 'ARRAY'
)
SELECT page_id, position,
       entry ->> '$.id' AS id,
       CASE WHEN json_type(entry, '$.id') LIKE '%BIGINT'
            THEN TRY_CAST(entry ->> '$.id' AS BIGINT) END AS org_id,
       entry ->> '$.name' AS name,
       entry ->> '$.cf_company' AS societyId,
       entry ->> '$.cf_status' AS status_code,
       entry ->> '$.cf_golive' AS golive,
       entry ->> '$.cf_signature' AS signature,
       entry ->> '$.cf_end' AS contract_end,
       entry ->> '$.cf_award' AS award,
       entry ->> '$.cf_account.name' AS account,
       entry ->> '$.cf_churn' AS churn,
       entry ->> '$.update_time' AS update_time
FROM entries
WHERE json_type(entry) = 'OBJECT'
