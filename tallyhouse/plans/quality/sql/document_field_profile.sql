WITH RECURSIVE documents AS (
    SELECT 'bill_export' AS source, line_id AS number, doc AS text FROM bill_export
    UNION SELECT 'society_changes', change_id, doc FROM society_changes
    UNION SELECT 'crm_pages', page_id, body FROM crm_pages
), nodes(source, number, trail, node) AS (
    SELECT source, number, '', (CASE WHEN json_valid(text) THEN text END)::JSON AS root
    FROM documents
    WHERE json_type(root) = 'OBJECT'
    UNION ALL
    SELECT source, number, trail || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM (SELECT * FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')), json_each(node) AS child
)
SELECT source, trail[2:] AS path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       count(*) AS n_values, count(DISTINCT number) AS n_documents
FROM nodes
WHERE trail <> ''
GROUP BY ALL
