-- uses: company_months
SELECT societyId, count(*)::INT AS n_months, avg(total)::DOUBLE AS mean_spend,
       if(min(total) = max(total), 0, regr_slope(total, x)) AS slope,
       if(min(total) = max(total), NULL, regr_r2(total, x)) AS r_squared
FROM (SELECT *, date_diff('month', DATE '2022-10-01', month) AS x FROM company_months)
WHERE started AND yearMonth <= '2025-11'
GROUP BY societyId
HAVING count(*) >= 12
