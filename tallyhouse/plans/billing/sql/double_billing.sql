-- uses: counted_bills
WITH marked AS (
    SELECT *, coalesce(epoch_us(createdAt) - epoch_us(lag(createdAt) OVER alike) > 600000000, true) AS begins
    FROM counted_bills
    WHERE amount <> 0
    WINDOW alike AS (PARTITION BY societyId, billingId, amount ORDER BY createdAt, bill_id)
), chained AS (
    SELECT *, sum(begins::INT) OVER alike AS chain
    FROM marked
    WINDOW alike AS (PARTITION BY societyId, billingId, amount ORDER BY createdAt, bill_id)
)
SELECT bill_id, societyId, createdAt, amount::DOUBLE AS amount,
       max(bill_id) FILTER (begins) OVER (PARTITION BY societyId, billingId, amount, chain) AS original_id
FROM chained
QUALIFY NOT begins
