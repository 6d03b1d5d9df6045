-- The monthly totals on each company's twelve fiscal months, with both warning tiers.
-- uses: company_calendar, fiscal_months, monthly_totals
WITH grid AS (
    SELECT c.societyId, c.societyName, mois, yearMonth, fiscal_year, total,
           row_number() OVER (PARTITION BY c.societyId ORDER BY yearMonth NULLS LAST, mois) AS line
    FROM company_calendar c
    JOIN fiscal_months USING (month_number)
    LEFT JOIN monthly_totals t ON t.societyId = c.societyId AND month(t.month) = month_number
), zero_stretches AS (
    SELECT start.societyId, start.line, size
    FROM (SELECT societyId, line, unnest([2, 3]) AS size FROM grid) start
    JOIN grid g ON g.societyId = start.societyId AND g.line - start.line BETWEEN 0 AND size - 1
    GROUP BY ALL
    HAVING count(*) = size AND sum(coalesce(total, 0)) = 0
)
SELECT g.*, max(z.size) AS warning
FROM grid g
LEFT JOIN zero_stretches z ON z.societyId = g.societyId AND g.line - z.line BETWEEN 0 AND z.size - 1
GROUP BY ALL
