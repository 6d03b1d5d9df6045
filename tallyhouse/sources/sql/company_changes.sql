-- Each distinct change that is a delete or has a readable document, with that document's values.
WITH parsed AS (
    SELECT * REPLACE ((CASE WHEN json_valid(doc) THEN doc END)::JSON AS doc)
    FROM (SELECT DISTINCT * FROM society_changes)
)
SELECT *,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
       CASE WHEN json_type(doc, '$.status') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> '$.status' AS INT) END AS status,
       CASE WHEN json_type(doc, '$.salesName') = 'VARCHAR' THEN doc ->> '$.salesName' END AS salesName,
       [json_extract_string(s, '$.name') FOR s IN json_extract(doc, '$.settings.subscriptions[*]')
        IF json_type(s, '$.name') = 'VARCHAR'][1] AS pack_name,
       coalesce(list_sum([
           TRY_CAST(json_extract_string(s, '$.price.amount') AS DECIMAL(18, 2))
           FOR s IN json_extract(doc, '$.settings.subscriptions[*]')
           IF json_type(s, '$.price.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')]), 0) AS list_price,
       CASE json_type(doc, '$.billings') WHEN 'OBJECT' THEN [json_extract(doc, '$.billings')]
            WHEN 'ARRAY' THEN json_extract(doc, '$.billings[*]') ELSE [] END AS entities
FROM parsed
WHERE op = 'delete' OR json_type(doc) = 'OBJECT'
