SELECT _id AS societyId, status::VARCHAR AS status, timezone('UTC', createdAt)::VARCHAR AS createdAt,
       fullVoucher::VARCHAR AS fullVoucher, to_json(corporateCodes)::VARCHAR AS corporateCodes
FROM societies
