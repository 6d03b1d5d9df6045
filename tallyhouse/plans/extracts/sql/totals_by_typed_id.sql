SELECT lower(societyId) AS societyId, strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth,
       coalesce(sum(price.amount), 0)::DOUBLE AS totalAmount
FROM bills
WHERE type = 'resume' AND createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00' AND societyId IS NOT NULL
GROUP BY ALL
