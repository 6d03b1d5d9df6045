-- uses: counted_bills
SELECT societyId, billingId AS entity_id, count(*) AS n_bills,
       coalesce(sum(amount), 0)::DOUBLE AS spend,
       if(e._id IS NULL, 'no_record', 'filed_elsewhere') AS finding
FROM counted_bills LEFT JOIN billings e ON e._id = billingId
WHERE billingId IS NOT NULL AND lower(e.companyId) IS DISTINCT FROM societyId
GROUP BY ALL
