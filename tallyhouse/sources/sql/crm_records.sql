-- The last organisation that names each known company.
-- uses: crm_entries
SELECT * FROM crm_entries
WHERE societyId IN (SELECT _id FROM societies)
QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY page_id DESC, position DESC) = 1
