-- uses: merged_bills, monthly_totals
WITH rebuilt AS (
    SELECT lower(societyId) AS societyId, strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth,
           coalesce(sum(amount), 0) AS rebuilt_total
    FROM merged_bills
    WHERE type = 'resume' AND createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
      AND lower(societyId) IN (SELECT _id FROM societies)
    GROUP BY ALL
)
SELECT societyId, yearMonth, total::DOUBLE AS old_total, rebuilt_total::DOUBLE AS new_total,
       CASE WHEN total IS NULL THEN 'added' WHEN rebuilt_total IS NULL THEN 'removed'
            WHEN total = rebuilt_total THEN 'same' ELSE 'changed' END AS change
FROM monthly_totals FULL JOIN rebuilt USING (societyId, yearMonth)
