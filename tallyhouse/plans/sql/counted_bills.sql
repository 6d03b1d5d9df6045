-- The summary bills after the cut-off that name a known company, placed on the UTC calendar.
SELECT b._id AS bill_id, s._id AS societyId, b.billingId, b.createdAt, b.storedAt,
       b.price.amount::DECIMAL(28, 2) AS amount,
       timezone('UTC', b.createdAt)::DATE AS day,
       date_trunc('month', day)::DATE AS month,
       strftime(day, '%Y-%m') AS yearMonth,
       year(day) - (month(day) < 10)::INT AS opening_year,
       opening_year || '-' || (opening_year + 1) AS fiscal_year
FROM bills b
JOIN societies s ON lower(b.societyId) = s._id
WHERE b.type = 'resume' AND b.createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
