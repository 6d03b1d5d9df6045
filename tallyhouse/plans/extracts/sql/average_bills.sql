-- uses: monthly_totals
SELECT societyId, yearMonth, n_bills, round_even(total::DOUBLE / n_bills * 100, 0) / 100 AS average_bill
FROM monthly_totals
