-- uses: negotiated_rates
SELECT coalesce(nullif(COLUMNS(*), 'nan'), '') FROM negotiated_rates
