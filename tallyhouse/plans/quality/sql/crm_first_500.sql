-- uses: crm_organisations
SELECT row_number() OVER (ORDER BY page_id, position)::INT AS row_no, page_id, position,
       name AS societyName, societyId
FROM crm_organisations
QUALIFY row_no <= 500
