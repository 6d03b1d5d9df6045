-- Spend per company and billed fiscal year.
-- uses: monthly_totals
SELECT societyId, societyName, opening_year, fiscal_year, sum(total) AS spend
FROM monthly_totals
GROUP BY ALL
