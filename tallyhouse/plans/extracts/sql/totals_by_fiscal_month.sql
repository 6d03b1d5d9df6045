-- uses: monthly_totals, fiscal_months
SELECT societyId, yearMonth, mois, total::DOUBLE AS totalAmount
FROM monthly_totals JOIN fiscal_months ON month_number = month(month)
