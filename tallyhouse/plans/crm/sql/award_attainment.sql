-- uses: crm_records, counted_bills
WITH awards AS (
    SELECT societyId, TRY_CAST(award AS DECIMAL(18, 2)) AS awarded
    FROM crm_records
    WHERE regexp_full_match(award, '\d{1,15}(\.\d\d?)?') AND awarded > 0
), progress AS (
    SELECT *, sum(amount) OVER (PARTITION BY societyId ORDER BY createdAt) AS so_far
    FROM counted_bills
    WHERE fiscal_year = '2024-2025'
)
SELECT societyId, awarded::DOUBLE AS award, coalesce(sum(amount), 0)::DOUBLE AS spend,
       spend / awarded AS attainment, min(createdAt) FILTER (so_far >= awarded) AS reached_at
FROM awards LEFT JOIN progress USING (societyId)
GROUP BY societyId, awarded
