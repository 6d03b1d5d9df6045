-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
-- uses: current_organisations
WITH unlinked AS (
    SELECT org_id, lower(trim(o.name, ' ')) AS sought
    FROM current_organisations o ANTI JOIN societies ON _id = societyId
), plausible AS MATERIALIZED (
    SELECT org_id, _id, sought, known
    FROM unlinked
    JOIN (SELECT _id, lower(trim(name, ' ')) AS known FROM societies)
      ON CASE WHEN abs(length(sought) - length(known)) <= 2 THEN levenshtein(sought, known) <= 8 END
    WHERE sought <> '' AND known <> ''
), measured AS (
    SELECT org_id, _id,
           array_to_string(list_sort(list_distinct(string_split(sought || known, ''))), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
           levenshtein(translate(sought, letters, bytes), translate(known, letters, bytes)) AS edits
    FROM plausible
)
SELECT u.org_id, first(_id ORDER BY edits, _id) AS societyId, min(edits)::INT AS distance,
       count(_id) AS n_candidates
FROM unlinked u LEFT JOIN measured m ON m.org_id = u.org_id AND edits <= 2
GROUP BY u.org_id
