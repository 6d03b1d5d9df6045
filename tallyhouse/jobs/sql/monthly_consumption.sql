-- uses: monthly_totals
SELECT societyId, societyName, yearMonth, year(month)::INT AS year, month(month)::INT AS month,
       total::DOUBLE AS totalAmount
FROM monthly_totals
