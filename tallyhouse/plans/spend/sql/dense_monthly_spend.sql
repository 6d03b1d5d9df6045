-- uses: company_months
WITH runs AS (
    SELECT *, sum((total <> 0)::INT) OVER (PARTITION BY societyId ORDER BY month)::INT AS run_id
    FROM company_months
    WHERE started
)
SELECT societyId, yearMonth, total::DOUBLE AS totalAmount, filled, run_id,
       sum((total = 0)::INT) OVER (PARTITION BY societyId, run_id ORDER BY month)::INT AS zero_streak
FROM runs
