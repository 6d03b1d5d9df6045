-- uses: company_months
SELECT societyId, yearMonth, total::DOUBLE AS totalAmount, filled
FROM company_months
WHERE yearMonth >= '2025-07'
