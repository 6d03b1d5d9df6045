-- uses: company_changes
SELECT change_id,
       CASE WHEN json_type(doc, '$._id."$oid"') = 'VARCHAR' THEN lower(doc ->> '$._id."$oid"') END AS _id,
       name, status,
       CASE WHEN regexp_matches(doc ->> '$.createdAt."$date"', 'T.*(Z|[+-]\d\d:\d\d)$')
            THEN TRY_CAST(doc ->> '$.createdAt."$date"' AS TIMESTAMPTZ) END AS createdAt,
       CASE WHEN json_type(doc, '$.sub_price') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN doc ->> '$.sub_price' END AS sub_price,
       CASE WHEN json_type(doc, '$.settings.flight.sabre.vendor') = 'VARCHAR'
            THEN doc ->> '$.settings.flight.sabre.vendor' END AS flights,
       CASE WHEN json_type(doc, '$.settings.config.ssoConnect') = 'BOOLEAN'
            THEN (doc ->> '$.settings.config.ssoConnect') = 'true' END AS ssoConnect,
       coalesce(json_array_length(doc, '$.settings.subscriptions'), 0)::INT AS n_subscriptions,
       len(entities)::INT AS n_entities,
       coalesce(array_to_string([json_extract_string(e, '$._id."$oid"') FOR e IN entities
                                 IF json_type(e, '$._id."$oid"') = 'VARCHAR'], ','), '') AS entity_ids
FROM company_changes
WHERE json_type(doc) = 'OBJECT'
