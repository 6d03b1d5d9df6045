-- Every billed company in every month from the cut-off to the run; `started` from its first bill.
-- uses: monthly_totals
WITH frame AS (
    SELECT societyId, first_month,
           unnest(generate_series(DATE '2022-10-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT societyId, min(month) AS first_month FROM monthly_totals GROUP BY ALL)
)
SELECT societyId, month, strftime(month, '%Y-%m') AS yearMonth,
       coalesce(total, 0) AS total, n_bills IS NULL AS filled, month >= first_month AS started
FROM frame LEFT JOIN monthly_totals USING (societyId, month)
