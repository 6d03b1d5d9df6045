-- uses: yearly_totals
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY fiscal_year ORDER BY spend DESC) AS place FROM yearly_totals
)
SELECT now.fiscal_year, now.societyId, now.societyName, now.spend::DOUBLE AS spend,
       now.place AS spend_rank, past.place AS previous_rank
FROM ranked now
LEFT JOIN ranked past ON past.societyId = now.societyId AND past.opening_year = now.opening_year - 1
WHERE now.place <= 20
