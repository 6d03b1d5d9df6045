-- uses: bill_register
SELECT * FROM bill_register WHERE createdAt > TIMESTAMPTZ '2022-10-01 00:00:00+00'
