-- uses: counted_bills
SELECT timezone('UTC', (day - days_in::INT)::TIMESTAMP) AS window_start, count(*) AS n_bills,
       sum(greatest(amount, 0))::DOUBLE AS billed, sum(greatest(-amount, 0))::DOUBLE AS refunded,
       refunded / nullif(billed, 0) AS refund_ratio
FROM (SELECT day, amount, unnest(range(7)) AS days_in FROM counted_bills)
GROUP BY window_start
