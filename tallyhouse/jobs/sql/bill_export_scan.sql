-- uses: export_lines
SELECT * EXCLUDE (exportedAt) REPLACE (amount::DOUBLE AS amount) FROM export_lines
