SELECT b._id, nullif(b.type, '') AS type, nullif(b.societyId, '') AS societyId, b.createdAt,
       b.price.amount::DOUBLE AS amount, nullif(e.raison, '') AS raison,
       nullif(e.address.label, '') AS address
FROM bills b LEFT JOIN billings e ON e._id = b.billingId
