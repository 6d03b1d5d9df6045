-- uses: look_back_totals
SELECT societyId, yearMonth, totalAmount FROM look_back_totals WHERE NOT filled
