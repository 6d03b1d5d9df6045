-- uses: current_organisations
WITH RECURSIVE clues AS (
    SELECT org_id, 'name' AS kind, lower(trim(name, ' ')) AS clue FROM current_organisations
    WHERE clue <> ''
    UNION ALL
    SELECT org_id, 'company', lower(trim(societyId, ' ')) AS clue FROM current_organisations
    WHERE regexp_full_match(clue, '[0-9a-f]{24}')
), reach(org_id, reached) AS (
    SELECT DISTINCT org_id, org_id FROM clues
    UNION
    SELECT reach.org_id, other.org_id
    FROM reach JOIN clues one ON one.org_id = reached JOIN clues other USING (kind, clue)
)
SELECT org_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY org_id
HAVING count(*) >= 2
