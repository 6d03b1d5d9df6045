-- uses: export_lines, company_changes, company_facts, crm_organisations
WITH runs(run_date, merged_before, look_back) AS (
    VALUES (DATE '2025-12-01', TIMESTAMPTZ '-infinity', 7),
           (DATE '2025-12-08', TIMESTAMPTZ '2025-12-08 00:00:00+00', 6),
           (DATE '2025-12-15', TIMESTAMPTZ 'infinity', 6)
), stored_bills AS (
    SELECT * FROM (
        SELECT run_date, _id, type, societyId, createdAt, price.amount, NULL AS line_id
        FROM runs, bills
        UNION ALL
        SELECT run_date, _id, type, societyId, createdAt, amount, line_id
        FROM runs JOIN export_lines ON verdict = 'ok' AND exportedAt < merged_before
    )
    QUALIFY row_number() OVER (PARTITION BY run_date, _id ORDER BY line_id DESC NULLS LAST) = 1
), stored_companies AS (
    SELECT * FROM (
        SELECT run_date, societyId, name, status, pack_name,
               'copy' AS op, NULL AS changedAt, NULL AS change_id
        FROM runs, company_facts
        UNION ALL
        SELECT run_date, societyId, name, status, pack_name, op, changedAt, change_id
        FROM runs JOIN company_changes
          ON changedAt >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND changedAt < merged_before
    )
    QUALIFY row_number() OVER (
        PARTITION BY run_date, societyId ORDER BY changedAt DESC NULLS LAST, change_id DESC) = 1
), months AS (
    SELECT run_date, lower(societyId) AS societyId,
           date_trunc('month', timezone('UTC', createdAt))::DATE AS month,
           coalesce(sum(amount), 0) AS total
    FROM stored_bills
    WHERE type = 'resume' AND createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
    GROUP BY ALL
), spending AS (
    SELECT run_date, societyId, count(*) AS n_months, sum(total) AS spend,
           count(*) + 12 - count(DISTINCT month(month)) AS n_grid_rows,
           least(look_back, date_diff(
               'month', max(month) FILTER (total <> 0 AND month <= run_date), run_date)) AS streak
    FROM months JOIN runs USING (run_date)
    GROUP BY run_date, societyId, look_back
), entries AS (
    SELECT societyId, count(*) AS n_entries FROM crm_organisations GROUP BY ALL
)
SELECT run_date, societyId, replace(name, '+Simple', 'Plus Simple') AS societyName,
       n_months::INT AS n_months, spend::DOUBLE AS spend,
       CASE WHEN streak >= 2 THEN streak::INT END AS warning_month,
       CASE WHEN status = 0 THEN pack_name END AS pack_name,
       n_grid_rows * coalesce(n_entries, 1) AS n_overview_rows
FROM spending
JOIN stored_companies USING (run_date, societyId)
LEFT JOIN entries USING (societyId)
WHERE op <> 'delete'
