-- uses: reporting_run
SELECT 1 AS attempt, step_no, step,
       CASE WHEN step_no < 7 THEN status WHEN step_no = 7 THEN 'failed' ELSE 'skipped' END AS status,
       if(step_no < 7, n_rows, NULL) AS n_rows
FROM reporting_run
UNION ALL
SELECT 2, * FROM reporting_run
