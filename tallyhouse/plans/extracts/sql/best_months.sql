-- uses: monthly_totals
SELECT societyId, yearMonth, total::DOUBLE AS totalAmount
FROM monthly_totals
WHERE yearMonth <= '2025-09'
QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY total DESC, month) = 1
