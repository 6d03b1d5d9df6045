-- uses: company_changes, company_facts
WITH deciding AS (
    SELECT * FROM company_changes
    WHERE changedAt >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY changedAt DESC, change_id DESC) = 1
)
SELECT societyId, name, status, salesName, pack_name, coalesce(len(billings), 0)::INT AS n_entities,
       'kept' AS origin
FROM company_facts ANTI JOIN deciding USING (societyId)
UNION ALL
SELECT societyId, name, status, salesName, pack_name, len(entities)::INT,
       if(societyId IN (SELECT _id FROM societies), 'updated', 'inserted')
FROM deciding
WHERE op <> 'delete'
