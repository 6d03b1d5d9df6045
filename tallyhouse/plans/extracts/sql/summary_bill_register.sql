-- uses: bill_register
SELECT * FROM bill_register WHERE type = 'resume'
