-- uses: yearly_totals
WITH pairs AS (
    SELECT societyId, compared,
           coalesce(sum(spend) FILTER (opening_year < compared), 0) AS earlier,
           coalesce(sum(spend) FILTER (opening_year = compared), 0) AS later
    FROM (VALUES (2023), (2024)) AS years(compared)
    JOIN yearly_totals ON opening_year IN (compared - 1, compared)
    GROUP BY societyId, compared
)
SELECT compared || '-' || (compared + 1) AS fiscal_year,
       CASE WHEN earlier > 0 AND later > 0 AND later <> earlier THEN if(later > earlier, 'grew', 'shrank')
            WHEN (earlier > 0) <> (later > 0) THEN if(later > 0, 'won', 'lost')
            ELSE 'other' END AS movement,
       count(*) AS n_companies, sum(earlier)::DOUBLE AS previous_spend,
       sum(later)::DOUBLE AS current_spend, sum(later - earlier)::DOUBLE AS delta
FROM pairs
GROUP BY ALL
