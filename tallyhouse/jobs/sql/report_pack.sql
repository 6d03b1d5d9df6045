-- uses: account_overview, negotiated_rates, inactivity_alerts, billing_entities, inactive_entities
SELECT *, (n_rows + 1) * n_columns AS n_cells
FROM (VALUES
    ('reports', 'conso_updated', (SELECT count(*) FROM account_overview), 27),
    ('reports', 'tarif_nego', (SELECT count(*) FROM negotiated_rates), 5),
    ('reports', 'warning', (SELECT count(*) FROM inactivity_alerts), 5),
    ('reports', 'entities', (SELECT count(*) FROM billing_entities), 9),
    ('reports', 'entities_unactive', (SELECT count(*) FROM inactive_entities), 5),
    ('entities', 'Entities_Unactive', (SELECT count(*) FROM inactive_entities), 5),
    ('entities', 'Entities_Active', (SELECT count(*) FROM billing_entities), 9)
) AS tabs(destination, name, n_rows, n_columns)
