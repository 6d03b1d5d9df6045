-- uses: company_changes
WITH valued AS (
    SELECT *, if(op <> 'delete' AND status = 0, list_price, 0) AS worth FROM company_changes
), steps AS (
    SELECT strftime(timezone('UTC', changedAt), '%Y-%m') AS yearMonth, worth,
           lag(worth, 1, 0) OVER (PARTITION BY societyId ORDER BY changedAt, change_id) AS earlier
    FROM valued
)
SELECT yearMonth,
       sum(if(earlier = 0, worth, 0))::DOUBLE AS won,
       sum(if(0 IN (earlier, worth), 0, greatest(worth - earlier, 0)))::DOUBLE AS upgraded,
       sum(if(0 IN (earlier, worth), 0, least(worth - earlier, 0)))::DOUBLE AS downgraded,
       sum(if(worth = 0, -earlier, 0))::DOUBLE AS lost,
       sum(worth - earlier)::DOUBLE AS net,
       sum(sum(worth - earlier)) OVER (ORDER BY yearMonth)::DOUBLE AS closing_value
FROM steps
GROUP BY yearMonth
