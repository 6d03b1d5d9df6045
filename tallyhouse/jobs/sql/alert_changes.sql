-- uses: counted_bills
WITH seen AS (
    SELECT run_date, societyId, date_diff('month', month, run_date) AS ago, sum(amount) AS spend
    FROM (VALUES (DATE '2025-11-15'), (DATE '2025-12-15')) AS runs(run_date)
    JOIN counted_bills ON timezone('UTC', coalesce(storedAt, createdAt)) < run_date
    GROUP BY ALL
), alerts AS (
    SELECT run_date, societyId, least(min(ago) FILTER (ago >= 0 AND spend <> 0), 6)::INT AS streak
    FROM seen
    GROUP BY run_date, societyId
    HAVING streak >= 2
)
SELECT societyId,
       max(streak) FILTER (month(run_date) = 11) AS previous_streak,
       max(streak) FILTER (month(run_date) = 12) AS current_streak,
       CASE WHEN count(*) = 2 THEN 'ongoing' WHEN previous_streak IS NULL THEN 'new'
            ELSE 'cleared' END AS change
FROM alerts
GROUP BY societyId
