-- uses: counted_bills, company_changes
WITH credited AS (
    SELECT b.*, if(c.op = 'delete', NULL, c.salesName) AS rep
    FROM counted_bills b
    LEFT JOIN company_changes c ON c.societyId = b.societyId AND c.changedAt <= b.createdAt
    QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY changedAt DESC, change_id DESC) = 1
)
SELECT fiscal_year, rep, count(*) AS n_bills, coalesce(sum(amount), 0)::DOUBLE AS spend,
       coalesce(sum(amount) FILTER (s.salesName IS DISTINCT FROM rep), 0)::DOUBLE AS reassigned_spend
FROM credited JOIN societies s ON s._id = societyId
GROUP BY fiscal_year, rep
