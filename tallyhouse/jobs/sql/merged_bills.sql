-- The bills after the export, with exact amounts.
-- uses: export_lines
WITH incoming AS (
    SELECT * FROM export_lines
    WHERE verdict = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY _id)
)
SELECT _id, type, societyId, billingId, createdAt, price.amount, 'kept' AS origin
FROM bills ANTI JOIN incoming USING (_id)
UNION ALL
SELECT _id, type, societyId, billingId, createdAt, amount,
       if(_id IN (SELECT _id FROM bills), 'updated', 'inserted')
FROM incoming
