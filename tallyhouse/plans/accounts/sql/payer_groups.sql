-- uses: counted_bills
WITH RECURSIVE held AS (
    SELECT _id, 'mandate' AS kind, unnest([e.mandatId FOR e IN billings]) AS value FROM societies
    UNION
    SELECT _id, 'card', settings.amex.cardHolderName FROM societies
), reach(societyId, reached) AS (
    SELECT _id, _id FROM societies
    UNION
    SELECT societyId, other._id
    FROM reach JOIN held one ON one._id = reached JOIN held other USING (kind, value)
    WHERE value <> ''
), members AS (
    SELECT societyId, min(reached) AS group_id FROM reach GROUP BY societyId
)
SELECT societyId, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(spend) OVER (PARTITION BY group_id), 0)::DOUBLE AS group_spend
FROM members
LEFT JOIN (SELECT societyId, sum(amount) AS spend FROM counted_bills GROUP BY ALL) USING (societyId)
