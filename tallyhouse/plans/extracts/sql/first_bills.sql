-- uses: counted_bills
SELECT societyId, bill_id, createdAt, amount::DOUBLE AS amount
FROM counted_bills
QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY createdAt, bill_id) = 1
