-- uses: counted_bills
SELECT societyId, createdAt AS silent_since,
       lead(createdAt) OVER (PARTITION BY societyId ORDER BY createdAt) AS resumed_at
FROM (SELECT DISTINCT societyId, createdAt FROM counted_bills WHERE day < DATE '2025-12-15')
QUALIFY coalesce(resumed_at, TIMESTAMPTZ '2025-12-15 00:00:00+00') > createdAt + INTERVAL 1440 HOUR
