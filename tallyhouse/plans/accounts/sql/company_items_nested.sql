SELECT s._id AS societyId, s.id, count(i._id) AS n_items,
       coalesce(string_agg(i._id, ',' ORDER BY i._id), '') AS item_ids
FROM societies s LEFT JOIN trip_items i ON i.society._id IS NOT DISTINCT FROM s.id
WHERE s.status = 0
GROUP BY ALL
