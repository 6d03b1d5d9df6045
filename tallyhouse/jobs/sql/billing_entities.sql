-- uses: company_facts
SELECT societyId, societyName, e.raison, e.address.label AS address, e.service, e.mandatId,
       e.status AS mandat_status, settings.amex.cardHolderName AS amex,
       CASE WHEN amex IS NOT NULL THEN 'carte logée'
            WHEN e.mandatId IS NOT NULL THEN 'mandat'
            ELSE 'virement' END AS payment
FROM (SELECT *, unnest(billings) AS e FROM company_facts)
