-- uses: crm_records, yearly_totals
SELECT account, count(DISTINCT societyId) AS n_companies,
       count(DISTINCT societyId) FILTER (status_label = 'ACTIF') AS n_active,
       count(DISTINCT societyId) FILTER (status_label = 'INACTIF') AS n_inactive,
       count(DISTINCT societyId) FILTER (status_label = 'TEST') AS n_test,
       coalesce(sum(spend) FILTER (opening_year = 2022), 0)::DOUBLE AS fy_2022_2023,
       coalesce(sum(spend) FILTER (opening_year = 2023), 0)::DOUBLE AS fy_2023_2024,
       coalesce(sum(spend) FILTER (opening_year = 2024), 0)::DOUBLE AS fy_2024_2025
FROM crm_records LEFT JOIN yearly_totals USING (societyId)
GROUP BY account
