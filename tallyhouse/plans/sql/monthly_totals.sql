-- Spend per company and billed month.
-- uses: counted_bills, company_facts
SELECT societyId, societyName, month, yearMonth, opening_year, fiscal_year,
       count(*) AS n_bills, coalesce(sum(amount), 0) AS total
FROM counted_bills JOIN company_facts USING (societyId)
GROUP BY ALL
