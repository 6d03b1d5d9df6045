-- uses: account_overview, company_facts
WITH spelled AS (
    SELECT o.* REPLACE (
               if(o.status = 0, c.agreed_price, NULL)::DOUBLE AS sub_price,
               timezone('UTC', o.createdAt) AS createdAt,
               if(o.status = 0, c.pack_price, NULL) AS pack_price)
    FROM account_overview o JOIN company_facts c ON c.societyId = o.societyId
)
SELECT coalesce(COLUMNS('^(societyId|mois|yearMonth)$'), ''),
       COLUMNS('^fy_'),
       coalesce(nullif(COLUMNS('^(warning|range|id|status)$')::VARCHAR, 'nan'), ''),
       sub_price,
       coalesce(nullif(COLUMNS([
           'fceCode', 'createdAt', 'salesName', 'fullVoucher', 'pack_name', 'pack_price', 'bluebizz',
           'ssoConnect', 'societyName', 'company_status', 'company_golive', 'signature',
           'fin_contrat', 'awarde', 'account', 'churn'])::VARCHAR, 'nan'), '')
FROM spelled
