-- uses: monthly_totals
SELECT societyId, yearMonth, if(opening_year <= 2024, fiscal_year, NULL) AS "range",
       total::DOUBLE AS totalAmount
FROM monthly_totals
