SELECT _id, type, status, createdAt, rateCode, billId, society._id AS society_id,
       price.amount::DOUBLE AS amount
FROM trip_items
