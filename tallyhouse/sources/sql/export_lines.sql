-- Each distinct line of the bill export with its verdict and typed values.
WITH parsed AS (
    SELECT line_id, exportedAt, (CASE WHEN json_valid(doc) THEN doc END)::JSON AS doc
    FROM (SELECT DISTINCT * FROM bill_export)
), checked AS (
    SELECT line_id, exportedAt,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN regexp_full_match((doc -> '$._id."$oid"')::VARCHAR, '"[0-9a-fA-F]{24}"') THEN 'ok'
                ELSE 'bad_id' END AS verdict,
           CASE WHEN verdict = 'ok' THEN doc END AS bill
    FROM parsed
)
SELECT line_id, exportedAt, verdict,
       lower(bill ->> '$._id."$oid"') AS _id,
       CASE WHEN json_type(bill, '$.type') = 'VARCHAR' THEN bill ->> '$.type' END AS type,
       CASE WHEN json_type(bill, '$.societyId') = 'VARCHAR' THEN bill ->> '$.societyId' END AS societyId,
       CASE WHEN json_type(bill, '$.billingId') = 'VARCHAR' THEN bill ->> '$.billingId' END AS billingId,
       CASE WHEN regexp_matches(bill ->> '$.createdAt."$date"', 'T.*(Z|[+-]\d\d:\d\d)$')
            THEN TRY_CAST(bill ->> '$.createdAt."$date"' AS TIMESTAMPTZ) END AS createdAt,
       CASE WHEN json_type(bill, '$.price.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(bill ->> '$.price.amount' AS DECIMAL(18, 2)) END AS amount
FROM checked
