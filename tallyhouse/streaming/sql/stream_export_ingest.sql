-- uses: export_lines
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', exportedAt))) AS hour_start,
       count(*) FILTER (verdict = 'ok') AS n_accepted, count(*) FILTER (verdict <> 'ok') AS n_rejected,
       coalesce(sum(amount), 0)::DOUBLE AS amount
FROM export_lines
GROUP BY hour_start
