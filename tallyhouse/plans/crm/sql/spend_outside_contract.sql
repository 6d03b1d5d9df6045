-- uses: crm_records, counted_bills
SELECT societyId,
       CASE WHEN day > churned_on THEN 'after_churn' WHEN day > ends_on THEN 'after_end'
            WHEN day < signed_on THEN 'before_signature' END AS reason,
       count(*) AS n_bills, coalesce(sum(amount), 0)::DOUBLE AS spend,
       min(day) AS first_day, max(day) AS last_day
FROM counted_bills JOIN crm_records USING (societyId)
WHERE reason IS NOT NULL
GROUP BY ALL
