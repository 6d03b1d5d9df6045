-- uses: report_pack
SELECT step_no, step, 'success' AS status, n_rows::BIGINT AS n_rows
FROM (VALUES
    (1, 'fiscal_consumption', (SELECT count(*) FROM fiscal_consumption)),
    (2, 'inactivity_alerts', (SELECT count(*) FROM inactivity_alerts)),
    (3, 'company_base', (SELECT count(*) FROM company_base)),
    (4, 'negotiated_rates', (SELECT count(*) FROM negotiated_rates)),
    (5, 'billing_entities', (SELECT count(*) FROM billing_entities)),
    (6, 'entity_tabs', (SELECT sum(n_rows) FROM report_pack WHERE destination = 'entities')),
    (7, 'crm_portfolio', (SELECT count(*) FROM crm_portfolio)),
    (8, 'account_overview', (SELECT count(*) FROM account_overview)),
    (9, 'report_pack', (SELECT sum(n_rows) FROM report_pack WHERE destination = 'reports'))
) AS steps(step_no, step, n_rows)
