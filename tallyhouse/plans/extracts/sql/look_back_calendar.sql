SELECT _id AS societyId,
       unnest(['2025-07', '2025-08', '2025-09', '2025-10', '2025-11', '2025-12']) AS yearMonth
FROM societies
