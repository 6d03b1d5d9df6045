-- uses: look_back_streaks
SELECT *, if(yearMonth = '2025-12' AND zero_streak >= 2, zero_streak, NULL) AS warning_month
FROM look_back_streaks
