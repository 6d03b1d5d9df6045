SELECT b._id, b.companyId, b.status, b.raison, s.name, s.salesName
FROM billings b JOIN societies s ON s._id = lower(b.companyId)
