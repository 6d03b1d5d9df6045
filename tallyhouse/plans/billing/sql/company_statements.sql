-- uses: counted_bills
SELECT bill_id, societyId, createdAt, amount::DOUBLE AS amount, row_number() OVER lines AS line_no,
       sum(coalesce(amount, 0)) OVER lines::DOUBLE AS running_total,
       lag(createdAt) OVER lines AS previous_bill_at
FROM counted_bills
WINDOW lines AS (PARTITION BY societyId ORDER BY createdAt, bill_id)
