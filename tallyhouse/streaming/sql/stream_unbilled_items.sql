SELECT i._id AS item_id, i.society._id AS company_ref, i.createdAt AS booked_at,
       i.price.amount::DOUBLE AS amount, i.billId
FROM trip_items i
ANTI JOIN bills b
       ON b._id = i.billId AND b.createdAt BETWEEN i.createdAt AND i.createdAt + INTERVAL 720 HOUR
WHERE i.status = 'confirmed' AND i.createdAt < TIMESTAMPTZ '2025-11-15 00:00:00+00'
