-- uses: counted_bills
WITH arrivals AS (
    SELECT yearMonth, greatest(date_diff('month', month, timezone('UTC', storedAt)::DATE), 0)::INT AS lag_months,
           count(*) AS n_bills, coalesce(sum(amount), 0) AS arrived
    FROM counted_bills
    GROUP BY ALL
)
SELECT yearMonth, lag_months, n_bills, arrived::DOUBLE AS spend,
       sum(arrived) OVER (PARTITION BY yearMonth ORDER BY lag_months)::DOUBLE AS known_spend
FROM arrivals
