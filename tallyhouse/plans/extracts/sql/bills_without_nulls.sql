-- uses: bill_register
SELECT _id, coalesce(type, '') AS type, coalesce(societyId, '') AS societyId, coalesce(amount, 0) AS amount
FROM bill_register
