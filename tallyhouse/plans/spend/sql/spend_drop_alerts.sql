-- uses: company_months
WITH quarters AS (
    SELECT societyId, yearMonth,
           sum(total) OVER (months ROWS 2 PRECEDING) AS latest,
           sum(total) OVER (months ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS earlier,
           sum(total) OVER (months ROWS BETWEEN 14 PRECEDING AND 12 PRECEDING) AS year_ago
    FROM company_months
    WINDOW months AS (PARTITION BY societyId ORDER BY month)
)
SELECT societyId, yearMonth, latest::DOUBLE AS recent, earlier::DOUBLE AS previous,
       year_ago::DOUBLE AS last_year, 100 * (earlier - latest) / earlier AS drop_pct
FROM quarters
WHERE yearMonth BETWEEN '2023-12' AND '2025-11' AND latest > 0 AND 2 * latest < least(earlier, year_ago)
