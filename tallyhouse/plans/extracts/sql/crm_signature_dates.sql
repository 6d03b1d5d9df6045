-- uses: crm_entries
SELECT page_id, position, signature,
       TRY_CAST(regexp_extract(signature, '^\d{4}-\d\d') || '-01' AS DATE) AS signed_in, signed_on
FROM crm_entries
