WITH embedded AS (
    SELECT e._id AS entity_id, societyId, e.status, e.raison, e.address.label, true AS present
    FROM (SELECT _id AS societyId, unnest(billings) AS e, generate_subscripts(billings, 1) AS place
          FROM societies)
    WHERE e._id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY societyId, e._id ORDER BY place) = 1
), records AS (
    SELECT _id AS entity_id, lower(companyId) AS societyId, status, raison, address.label, true AS present
    FROM billings
), compared AS (
    SELECT entity_id, societyId, e.present AS is_embedded,
           if(e.present AND r.present, e.status IS DISTINCT FROM r.status, NULL) AS status_differs,
           if(e.present AND r.present, e.raison IS DISTINCT FROM r.raison, NULL) AS raison_differs,
           if(e.present AND r.present, e.label IS DISTINCT FROM r.label, NULL) AS address_differs
    FROM embedded e FULL JOIN records r USING (entity_id, societyId)
)
SELECT entity_id, societyId,
       CASE WHEN status_differs IS NULL THEN if(is_embedded, 'only_embedded', 'only_record')
            WHEN status_differs OR raison_differs OR address_differs THEN 'differs'
            ELSE 'same' END AS finding,
       status_differs, raison_differs, address_differs
FROM compared
