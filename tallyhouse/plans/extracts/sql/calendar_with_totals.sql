-- uses: fiscal_grid
SELECT societyId, yearMonth, month_number, total::DOUBLE AS totalAmount
FROM fiscal_grid JOIN fiscal_months USING (mois)
