-- uses: bill_register, export_lines
SELECT *, NULL::BIGINT AS line_id FROM bill_register
UNION ALL
SELECT _id, type, societyId, createdAt, amount::DOUBLE, line_id FROM export_lines WHERE verdict = 'ok'
