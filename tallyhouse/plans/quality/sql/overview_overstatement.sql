-- uses: account_overview, monthly_totals
WITH shown AS (
    SELECT societyId, count(*) // count(DISTINCT yearMonth) AS n_entries, sum(total) AS summed
    FROM account_overview JOIN monthly_totals USING (societyId, yearMonth)
    WHERE "range" IS NOT NULL
    GROUP BY societyId
)
SELECT societyId, n_entries, sum(total)::DOUBLE AS spend,
       (summed - sum(total))::DOUBLE AS overstated_by
FROM shown JOIN monthly_totals USING (societyId)
WHERE n_entries > 1 AND opening_year <= 2024
GROUP BY societyId, n_entries, summed
