-- uses: inactive_entities, billing_entities
SELECT 'Entities_Unactive' AS tab, _id AS row_id, name, raison, address, status, NULL AS payment
FROM inactive_entities
UNION ALL
SELECT 'Entities_Active', societyId, coalesce(societyName, ''), coalesce(raison, ''),
       coalesce(address, ''), coalesce(mandat_status, ''), payment
FROM billing_entities
