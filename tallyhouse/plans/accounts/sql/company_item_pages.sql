SELECT societyId, id, page, count(item_id) AS n_items,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids
FROM (
    SELECT s._id AS societyId, s.id, i._id AS item_id,
           (row_number() OVER (PARTITION BY s._id ORDER BY i._id) - 1) // 100 AS page
    FROM societies s LEFT JOIN trip_items i ON i.society._id IS NOT DISTINCT FROM s.id
    WHERE s.status = 0
)
GROUP BY ALL
