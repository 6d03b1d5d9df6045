-- uses: company_months
WITH to_date AS (
    SELECT *, sum(total) OVER (PARTITION BY societyId, year(month + INTERVAL 3 MONTH) ORDER BY month) AS ytd
    FROM company_months
)
SELECT now.societyId, now.yearMonth, now.total::DOUBLE AS totalAmount, now.ytd::DOUBLE AS ytd,
       past.ytd::DOUBLE AS prior_ytd, 100 * (now.ytd - past.ytd) / nullif(abs(past.ytd), 0) AS change_pct
FROM to_date now
JOIN to_date past ON past.societyId = now.societyId AND past.month = now.month - INTERVAL 1 YEAR
