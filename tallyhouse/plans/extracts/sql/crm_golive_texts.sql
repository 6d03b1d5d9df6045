-- uses: crm_organisations
SELECT page_id, position, golive, left(golive, 10) AS company_golive FROM crm_organisations
