-- uses: company_changes
SELECT status, pack_name, count(*) AS n_companies, sum(list_price)::DOUBLE AS list_total
FROM (
    SELECT * FROM company_changes
    QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY changedAt DESC, change_id DESC) = 1
)
WHERE op <> 'delete'
GROUP BY status, pack_name
