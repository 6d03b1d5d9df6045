SELECT _id, nullif(companyId, '') AS companyId, nullif(status, '') AS status, nullif(raison, '') AS raison,
       CASE WHEN address.label IS NOT NULL THEN to_json(address)::VARCHAR
            WHEN address IS NOT NULL THEN '{}' END AS address
FROM billings
