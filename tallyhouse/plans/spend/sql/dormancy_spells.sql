-- uses: dense_monthly_spend
WITH neighbours AS (
    SELECT *, lag(totalAmount) OVER months AS earlier, lead(totalAmount) OVER months AS later
    FROM dense_monthly_spend
    WINDOW months AS (PARTITION BY societyId ORDER BY yearMonth)
)
SELECT societyId, min(yearMonth) AS first_month, max(yearMonth) AS last_month,
       count(*)::INT AS n_months, last_month = '2025-12' AS ongoing,
       first(earlier ORDER BY yearMonth) AS spend_before, last(later ORDER BY yearMonth) AS spend_after
FROM neighbours
WHERE totalAmount = 0
GROUP BY societyId, run_id
HAVING count(*) >= 2
