-- uses: counted_bills
SELECT r.bill_id AS refund_id, r.societyId, r.amount::DOUBLE AS amount, o.bill_id AS original_id,
       o.createdAt AS original_at, o.month <> r.month AS crosses_month
FROM counted_bills r
LEFT JOIN counted_bills o
       ON o.societyId = r.societyId AND o.amount = -r.amount
      AND o.createdAt BETWEEN r.createdAt - INTERVAL 2160 HOUR AND r.createdAt
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.bill_id ORDER BY o.createdAt DESC, o.bill_id DESC) = 1
