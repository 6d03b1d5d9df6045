-- uses: bill_register
SELECT * EXCLUDE (closing_year), (closing_year - 1) || '-' || closing_year AS fiscal_year,
       amount < 0 AS is_refund
FROM (SELECT *, year(timezone('UTC', createdAt) + INTERVAL 3 MONTH) AS closing_year FROM bill_register)
