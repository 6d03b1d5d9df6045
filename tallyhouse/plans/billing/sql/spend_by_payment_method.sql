-- uses: counted_bills
WITH billed AS (
    SELECT b.*, s.settings.amex.cardHolderName AS card,
           [e FOR e IN s.billings IF e._id = b.billingId][1] AS entity
    FROM counted_bills b JOIN societies s ON s._id = b.societyId
)
SELECT yearMonth,
       CASE WHEN card IS NOT NULL THEN 'carte logée' WHEN entity IS NULL THEN 'unknown'
            WHEN entity.mandatId IS NOT NULL THEN 'mandat' ELSE 'virement' END AS payment,
       count(*) AS n_bills, count(DISTINCT societyId) AS n_companies,
       coalesce(sum(amount), 0)::DOUBLE AS spend
FROM billed
GROUP BY ALL
