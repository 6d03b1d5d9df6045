-- uses: counted_bills
SELECT e._id AS entity_id, e.raison, count(*) AS n_bills, coalesce(sum(amount), 0)::DOUBLE AS spend,
       max(createdAt) AS last_bill_at
FROM counted_bills JOIN billings e ON e._id = billingId
WHERE e.status = 'unactive' AND yearMonth BETWEEN '2025-07' AND '2025-12'
GROUP BY ALL
