-- uses: counted_bills
WITH runs AS (
    SELECT run_date::DATE AS run_date
    FROM generate_series(DATE '2022-11-01', DATE '2025-12-15', INTERVAL 1 DAY) AS days(run_date)
    WHERE day(run_date) IN (1, 15)
), seen AS (
    SELECT run_date, societyId, date_diff('month', month, run_date) AS ago, sum(amount) AS spend
    FROM runs JOIN counted_bills ON day < run_date
    GROUP BY ALL
)
SELECT run_date, societyId,
       least(min(ago) FILTER (spend <> 0), if(day(run_date) = 1, 7, 6))::INT AS warning_month
FROM seen
GROUP BY run_date, societyId
HAVING warning_month >= 2
