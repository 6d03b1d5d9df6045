-- uses: merged_bills
SELECT * REPLACE (amount::DOUBLE AS amount) FROM merged_bills
