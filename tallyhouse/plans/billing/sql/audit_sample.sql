-- uses: counted_bills
WITH accumulated AS (
    SELECT *, sum(amount) OVER (PARTITION BY fiscal_year ORDER BY createdAt, bill_id) AS so_far
    FROM counted_bills
    WHERE amount > 0
)
SELECT bill_id, fiscal_year, societyId, amount::DOUBLE AS amount, so_far::DOUBLE AS cumulative_amount,
       floor(so_far)::BIGINT // 50000 - floor(so_far - amount)::BIGINT // 50000 AS n_hits
FROM accumulated
WHERE n_hits > 0
