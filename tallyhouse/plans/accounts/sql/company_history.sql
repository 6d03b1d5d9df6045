-- uses: company_changes
WITH turning_points AS (
    SELECT * FROM company_changes
    WINDOW in_order AS (PARTITION BY societyId ORDER BY changedAt, change_id)
    QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER in_order = 'delete'
         OR name IS DISTINCT FROM lag(name) OVER in_order
         OR status IS DISTINCT FROM lag(status) OVER in_order
         OR salesName IS DISTINCT FROM lag(salesName) OVER in_order
         OR pack_name IS DISTINCT FROM lag(pack_name) OVER in_order
)
SELECT change_id, societyId, name, status, salesName, pack_name, changedAt AS valid_from,
       lead(changedAt) OVER (PARTITION BY societyId ORDER BY changedAt, change_id) AS valid_to
FROM turning_points
QUALIFY op <> 'delete'
