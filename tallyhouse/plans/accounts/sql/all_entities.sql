SELECT 'embedded' AS origin, e._id AS entity_id, societyId, e.raison, e.address.label AS address,
       e.status, e.service, e.mandatId
FROM (SELECT _id AS societyId, unnest(billings) AS e FROM societies)
UNION ALL
SELECT 'record', _id, lower(companyId), raison, address.label, status, NULL, NULL FROM billings
