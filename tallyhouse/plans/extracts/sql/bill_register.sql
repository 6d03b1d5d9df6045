-- Every bill as a flat row.
SELECT _id, type, societyId, createdAt, price.amount::DOUBLE AS amount FROM bills
