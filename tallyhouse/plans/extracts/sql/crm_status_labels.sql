-- uses: crm_entries
SELECT page_id, position, status_code, coalesce(status_label, status_code) AS company_status
FROM crm_entries
