-- uses: fiscal_grid
SELECT societyId, mois, yearMonth, total::DOUBLE AS totalAmount, warning FROM fiscal_grid
