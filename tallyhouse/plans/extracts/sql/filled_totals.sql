-- uses: monthly_totals, look_back_totals
SELECT societyId, yearMonth, total::DOUBLE AS totalAmount, false AS filled FROM monthly_totals
UNION ALL
SELECT * FROM look_back_totals WHERE filled
