SELECT companyId, _id, status FROM billings
