-- uses: look_back_totals
SELECT societyId, yearMonth FROM look_back_totals WHERE filled
