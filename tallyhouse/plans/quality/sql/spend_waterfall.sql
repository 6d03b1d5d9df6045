SELECT strftime(timezone('UTC', createdAt), '%Y-%m') AS yearMonth,
       CASE WHEN lower(trim(type, ' ')) IS DISTINCT FROM 'resume' THEN 'other_type'
            WHEN createdAt IS NULL THEN 'no_date'
            WHEN createdAt <= TIMESTAMPTZ '2022-10-01 00:00:00+00' THEN 'before_cutoff'
            WHEN type <> 'resume' THEN 'misspelled_type'
            WHEN societyId IS NULL THEN 'no_company'
            WHEN NOT regexp_full_match(societyId, '[0-9a-fA-F]{24}') THEN 'malformed_company'
            WHEN lower(societyId) NOT IN (SELECT _id FROM societies) THEN 'unknown_company'
            WHEN createdAt >= TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 'outside_periods'
            ELSE 'reported' END AS fate,
       count(*) AS n_bills, coalesce(sum(price.amount), 0)::DOUBLE AS amount
FROM bills
GROUP BY yearMonth, fate
