-- uses: monthly_totals
SELECT societyId, societyName, yearMonth, n_bills, total::DOUBLE AS totalAmount FROM monthly_totals
