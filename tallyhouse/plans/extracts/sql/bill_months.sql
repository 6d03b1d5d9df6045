SELECT _id, createdAt, strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth FROM bills
