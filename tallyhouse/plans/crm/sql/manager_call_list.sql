-- uses: inactivity_alerts, crm_records, monthly_totals
WITH calls AS (
    SELECT a.societyId, account, warning_month,
           coalesce(sum(total) FILTER (t.yearMonth BETWEEN '2024-12' AND '2025-11'), 0) AS at_risk
    FROM inactivity_alerts a JOIN crm_records USING (societyId) JOIN monthly_totals t USING (societyId)
    WHERE status_label = 'ACTIF'
    GROUP BY ALL
)
SELECT societyId, account, warning_month, at_risk::DOUBLE AS spend_at_risk,
       row_number() OVER (PARTITION BY account ORDER BY at_risk DESC, societyId) AS priority
FROM calls
