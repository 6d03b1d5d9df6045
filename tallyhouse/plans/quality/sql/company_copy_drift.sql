-- uses: company_changes, company_facts
WITH logged AS (
    SELECT * FROM company_changes
    WHERE changedAt < TIMESTAMPTZ '2025-12-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY changedAt DESC, change_id DESC) = 1
        AND op <> 'delete'
), compared AS (
    SELECT societyId, c._id, l.change_id,
           concat_ws(',', if(c.name IS DISTINCT FROM l.name, 'name', NULL),
                     if(c.status IS DISTINCT FROM l.status, 'status', NULL),
                     if(c.salesName IS DISTINCT FROM l.salesName, 'salesName', NULL),
                     if(c.pack_name IS DISTINCT FROM l.pack_name, 'pack_name', NULL)) AS unequal
    FROM company_facts c FULL JOIN logged l USING (societyId)
)
SELECT societyId,
       CASE WHEN change_id IS NULL THEN 'only_in_copy' WHEN _id IS NULL THEN 'only_in_log'
            WHEN unequal = '' THEN 'same' ELSE 'differs' END AS finding,
       if(finding = 'differs', unequal, NULL) AS differing
FROM compared
