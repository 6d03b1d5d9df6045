-- uses: inactivity_alerts, filled_totals, crm_records
SELECT r.account, societyId, a.societyName, t.yearMonth, t.totalAmount, t.filled,
       CASE WHEN t.yearMonth = '2025-12' THEN a.warning_month END AS warning_month
FROM filled_totals t
JOIN inactivity_alerts a USING (societyId)
LEFT JOIN crm_records r USING (societyId)
