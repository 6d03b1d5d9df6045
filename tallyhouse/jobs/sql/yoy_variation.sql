-- uses: fiscal_grid
SELECT societyName, societyId, mois,
       coalesce(sum(total) FILTER (fiscal_year = '2023-2024'), 0)::DOUBLE AS N_1,
       coalesce(sum(total) FILTER (fiscal_year = '2024-2025'), 0)::DOUBLE AS N,
       CASE WHEN N_1 = 0 AND N = 0 THEN 0
            WHEN N_1 = 0 THEN 'inf'::DOUBLE
            WHEN N = 0 THEN -100
            ELSE round_even((N - N_1) / abs(N_1) * 100 * 100, 0) / 100 END AS variation_pct
FROM fiscal_grid
GROUP BY societyName, societyId, mois
