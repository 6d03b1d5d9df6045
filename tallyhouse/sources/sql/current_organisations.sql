-- The last delivery of each organisation with an integer id.
-- uses: crm_organisations
SELECT * FROM crm_organisations
WHERE org_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY page_id DESC, position DESC) = 1
