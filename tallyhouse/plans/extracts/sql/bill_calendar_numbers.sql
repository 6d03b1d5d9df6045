SELECT _id, year(timezone('UTC', createdAt))::INT AS year, month(timezone('UTC', createdAt))::INT AS month
FROM bills
