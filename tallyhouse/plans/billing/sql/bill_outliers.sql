-- uses: counted_bills
WITH quartiles AS (
    SELECT societyId, list(amount ORDER BY amount) AS amounts,
           amounts[ceil(count(*) / 4)::BIGINT] AS low, amounts[ceil(3 * count(*) / 4)::BIGINT] AS high
    FROM counted_bills
    WHERE amount > 0
    GROUP BY societyId
    HAVING count(*) >= 12
)
SELECT bill_id, societyId, amount::DOUBLE AS amount, low::DOUBLE AS q1, high::DOUBLE AS q3,
       (4 * high - 3 * low)::DOUBLE AS fence
FROM counted_bills JOIN quartiles USING (societyId)
WHERE amount > 4 * high - 3 * low
