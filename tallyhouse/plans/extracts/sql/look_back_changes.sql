-- uses: look_back_totals
SELECT societyId, yearMonth,
       CASE WHEN earlier = 0 THEN if(totalAmount = 0, 0, 'inf'::DOUBLE)
            WHEN totalAmount = 0 THEN -100
            ELSE (totalAmount - earlier) / abs(earlier) * 100 END AS change_pct
FROM (
    SELECT *, lag(totalAmount) OVER (PARTITION BY societyId ORDER BY yearMonth) AS earlier
    FROM look_back_totals
)
WHERE earlier IS NOT NULL
