-- uses: warned_months, company_facts
SELECT 0::DOUBLE AS totalAmount, societyName, societyId, yearMonth, warning_month
FROM warned_months JOIN company_facts USING (societyId)
