-- uses: crm_records, monthly_totals
SELECT societyId, account, ends_on AS contract_end, (ends_on - DATE '2025-12-15')::INT AS days_left,
       coalesce(sum(total) FILTER (yearMonth BETWEEN '2024-12' AND '2025-11'), 0)::DOUBLE AS spend_12m,
       coalesce(sum(total) FILTER (yearMonth BETWEEN '2023-12' AND '2024-11'), 0)::DOUBLE AS prior_spend_12m
FROM crm_records LEFT JOIN monthly_totals USING (societyId)
WHERE churned_on IS NULL AND days_left BETWEEN 0 AND 180
GROUP BY ALL
