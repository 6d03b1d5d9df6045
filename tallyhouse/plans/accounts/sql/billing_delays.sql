WITH waits AS (
    SELECT i.type, i.price.amount, timezone('UTC', i.createdAt)::DATE AS booked_on,
           timezone('UTC', b.createdAt)::DATE - booked_on AS waited
    FROM trip_items i LEFT JOIN bills b ON b._id = i.billId
    WHERE i.status = 'confirmed' AND i.createdAt IS NOT NULL
)
SELECT strftime(booked_on, '%Y-%m') AS yearMonth, type, count(*) AS n_items,
       count(waited) AS n_billed, median(waited) AS median_days,
       quantile_cont(waited, 0.9) AS p90_days,
       coalesce(sum(amount) FILTER (waited IS NULL), 0)::DOUBLE AS unbilled_amount
FROM waits
GROUP BY ALL
