SELECT s._id AS societyId, coalesce(string_agg(b._id, ',' ORDER BY b._id), '') AS record_ids
FROM societies s LEFT JOIN billings b ON lower(b.companyId) = s._id
GROUP BY ALL
