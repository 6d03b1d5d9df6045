-- uses: dense_monthly_spend
WITH RECURSIVE months AS (
    SELECT least(zero_streak, 6) AS state,
           lead(least(zero_streak, 6)) OVER (PARTITION BY societyId ORDER BY yearMonth) AS next_state
    FROM dense_monthly_spend
    WHERE yearMonth <= '2025-11'
), chances AS (
    SELECT origin, target,
           coalesce(avg((next_state = target)::INT), (origin = target)::INT) AS chance
    FROM (SELECT origin, unnest(range(7)) AS target FROM range(7) AS states(origin))
    LEFT JOIN months ON state = origin
    GROUP BY origin, target
), outlook(months_ahead, state, expected_companies) AS (
    SELECT 0, origin::INT, count(state)::DOUBLE
    FROM range(7) AS states(origin) LEFT JOIN months ON state = origin AND next_state IS NULL
    GROUP BY origin
    UNION ALL
    SELECT months_ahead + 1, target::INT, sum(expected_companies * chance)
    FROM outlook JOIN chances ON origin = state
    WHERE months_ahead < 24
    GROUP BY months_ahead, target
)
SELECT * FROM outlook WHERE months_ahead > 0
