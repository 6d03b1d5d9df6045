-- uses: company_months
SELECT societyId, yearMonth,
       CASE WHEN 0 IN (back_2 + back_1 + total, back_1 + total + on_1, total + on_1 + on_2) THEN 3
            WHEN 0 IN (back_1 + total, total + on_1) THEN 2 END AS warning
FROM (
    SELECT *, lag(total, 2) OVER months AS back_2, lag(total) OVER months AS back_1,
           lead(total) OVER months AS on_1, lead(total, 2) OVER months AS on_2
    FROM company_months
    WHERE started
    WINDOW months AS (PARTITION BY societyId ORDER BY month)
)
