-- uses: company_months
WITH members AS (
    SELECT *, min(month) FILTER (total > 0) OVER (PARTITION BY societyId) AS joined
    FROM company_months
    WHERE yearMonth <= '2025-11'
)
SELECT strftime(joined, '%Y-%m') AS cohort, date_diff('month', joined, month)::INT AS age,
       count(*) AS cohort_size, count(*) FILTER (total > 0) AS n_active,
       n_active / cohort_size AS retention, sum(greatest(total, 0))::DOUBLE AS spend
FROM members
WHERE month >= joined
GROUP BY joined, month
