WITH compared AS (
    SELECT billId, count(*) AS n_items,
           coalesce(sum(i.price.amount) FILTER (i.status IS DISTINCT FROM 'cancelled'), 0) AS owed,
           any_value(if(b._id IS NULL, NULL, coalesce(b.price.amount, 0))) AS charged
    FROM trip_items i LEFT JOIN bills b ON b._id = i.billId
    WHERE billId IS NOT NULL
    GROUP BY billId
)
SELECT billId, n_items, owed::DOUBLE AS booked, charged::DOUBLE AS billed,
       (charged - owed)::DOUBLE AS difference,
       CASE WHEN charged IS NULL THEN 'unknown_bill' WHEN charged > owed THEN 'overbilled'
            ELSE 'underbilled' END AS finding
FROM compared
WHERE charged IS DISTINCT FROM owed
