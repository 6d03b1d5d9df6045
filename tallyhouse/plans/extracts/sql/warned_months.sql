-- uses: look_back_warnings
SELECT * FROM look_back_warnings WHERE warning_month IS NOT NULL
