-- uses: crm_records, counted_bills
SELECT strftime(signed_on, '%Y-%m') AS signature_month, count(*) AS n_signed,
       count(live_on) AS n_live, count(billed_on) AS n_billed,
       median(live_on - signed_on) AS median_days_to_live,
       median(billed_on - signed_on) AS median_days_to_bill
FROM crm_records
LEFT JOIN (SELECT societyId, min(day) AS billed_on FROM counted_bills GROUP BY ALL) USING (societyId)
WHERE signed_on >= DATE '2022-10-01'
GROUP BY ALL
