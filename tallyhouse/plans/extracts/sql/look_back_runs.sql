-- uses: look_back_totals
SELECT societyId, yearMonth,
       sum((totalAmount <> 0)::INT) OVER (PARTITION BY societyId ORDER BY yearMonth)::INT AS run_id
FROM look_back_totals
