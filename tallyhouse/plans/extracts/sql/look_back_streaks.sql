-- uses: look_back_runs
SELECT societyId, yearMonth,
       sum((totalAmount = 0)::INT) OVER (PARTITION BY societyId, run_id ORDER BY yearMonth)::INT AS zero_streak
FROM look_back_totals JOIN look_back_runs USING (societyId, yearMonth)
