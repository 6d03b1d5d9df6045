-- uses: counted_bills, company_facts
SELECT grouping(fiscal_year, salesName, pack_name)::INT AS totalled, fiscal_year, salesName, pack_name,
       count(*) AS n_bills, count(DISTINCT societyId) AS n_companies,
       coalesce(sum(amount), 0)::DOUBLE AS spend
FROM counted_bills JOIN company_facts USING (societyId)
GROUP BY CUBE (fiscal_year, salesName, pack_name)
HAVING count(*) > 0
