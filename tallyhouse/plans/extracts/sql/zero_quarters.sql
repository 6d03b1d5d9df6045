-- uses: graded_zero_stretches
SELECT societyId, yearMonth, nullif(warning, 2) AS warning FROM graded_zero_stretches
