SELECT _id AS societyId, e._id AS entity_id,
       CASE WHEN settings.amex.cardHolderName IS NOT NULL THEN 'carte logée'
            WHEN e.mandatId IS NOT NULL THEN 'mandat' ELSE 'virement' END AS payment
FROM (SELECT *, unnest(billings) AS e FROM societies)
