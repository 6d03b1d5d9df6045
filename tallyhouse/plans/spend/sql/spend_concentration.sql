-- uses: yearly_totals
WITH ranked AS (
    SELECT *, row_number() OVER largest_first AS position, sum(spend) OVER largest_first AS so_far,
           sum(spend) OVER (PARTITION BY fiscal_year) AS whole
    FROM yearly_totals
    WHERE spend > 0
    WINDOW largest_first AS (PARTITION BY fiscal_year ORDER BY spend DESC, societyId)
)
SELECT fiscal_year, societyId, spend::DOUBLE AS spend, position, so_far / whole AS cumulative_share,
       CASE WHEN so_far - spend < whole * 0.8 THEN 'A'
            WHEN so_far - spend < whole * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
