SELECT b._id, s.name, b.raison, b.address.label AS address, b.status
FROM billings b JOIN societies s ON lower(b.companyId) = s._id
WHERE b.status = 'unactive'
