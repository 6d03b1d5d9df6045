-- uses: crm_entries
WITH in_crm AS (
    SELECT societyId AS crm_id, count(DISTINCT id) AS n_ids,
           last(status_code ORDER BY page_id, position) AS crm_code,
           last(status_label ORDER BY page_id, position) AS crm_label
    FROM crm_entries
    WHERE societyId IS NOT NULL
    GROUP BY societyId
)
SELECT coalesce(_id, crm_id) AS societyId, coalesce(n_ids, 0) AS n_organisations, crm_code, status,
       CASE WHEN crm_id IS NULL THEN 'not_in_crm'
            WHEN _id IS NULL THEN 'unknown_company'
            WHEN n_ids > 1 THEN 'several_organisations'
            WHEN status = 0 AND crm_label = 'INACTIF' OR status <> 0 AND crm_label = 'ACTIF'
            THEN 'status_conflict'
            ELSE 'ok' END AS finding
FROM societies FULL JOIN in_crm ON crm_id = _id
