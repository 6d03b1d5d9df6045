-- uses: crm_organisations
WITH deliveries AS (
    SELECT page_id, position,
           id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY page_id, position) > 1 AS repeated
    FROM crm_organisations
), pages AS (
    SELECT page_id, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM crm_pages
)
SELECT page_id,
       CASE WHEN any_value(json_type(doc)) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN any_value(json_type(doc, '$.data')) IS DISTINCT FROM 'ARRAY' THEN 'error'
            WHEN count(position) = 0 THEN 'empty' ELSE 'ok' END AS state,
       count(position) AS n_organisations, count(*) FILTER (repeated) AS n_repeats,
       n_organisations >= 500 AS at_limit
FROM pages LEFT JOIN deliveries USING (page_id)
GROUP BY page_id
