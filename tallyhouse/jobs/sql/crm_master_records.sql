-- uses: crm_entries
WITH kept AS (
    SELECT lower(trim(societyId, ' ')) AS societyId, org_id, update_time,
           nullif(name, '') AS societyName,
           nullif(coalesce(status_label, status_code), '') AS company_status,
           nullif(left(golive, 10), '') AS company_golive, nullif(signature, '') AS signature,
           nullif(contract_end, '') AS fin_contrat, nullif(award, '') AS awarde,
           nullif(account, '') AS account, nullif(churn, '') AS churn
    FROM crm_entries
    WHERE org_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY page_id DESC, position DESC) = 1
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY update_time DESC NULLS LAST, org_id DESC) AS place
    FROM kept
    WHERE societyId IN (SELECT _id FROM societies)
)
SELECT societyId, any_value(org_id ORDER BY place) AS org_id, count(*) AS n_organisations,
       any_value(societyName ORDER BY place) AS societyName,
       any_value(company_status ORDER BY place) AS company_status,
       any_value(company_golive ORDER BY place) AS company_golive,
       any_value(signature ORDER BY place) AS signature,
       any_value(fin_contrat ORDER BY place) AS fin_contrat,
       any_value(awarde ORDER BY place) AS awarde,
       any_value(account ORDER BY place) AS account,
       any_value(churn ORDER BY place) AS churn,
       (count(DISTINCT societyName) > 1)::INT
       + (count(DISTINCT company_status) > 1)::INT
       + (count(DISTINCT company_golive) > 1)::INT
       + (count(DISTINCT signature) > 1)::INT
       + (count(DISTINCT fin_contrat) > 1)::INT
       + (count(DISTINCT awarde) > 1)::INT
       + (count(DISTINCT account) > 1)::INT
       + (count(DISTINCT churn) > 1)::INT AS n_conflicts
FROM ranked
GROUP BY societyId
