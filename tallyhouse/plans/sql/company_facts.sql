-- Every company with the attributes that reports derive from it.
SELECT *,
       _id AS societyId,
       replace(name, '+Simple', 'Plus Simple') AS societyName,
       [s.name FOR s IN settings.subscriptions IF s.name IS NOT NULL][1] AS pack_name,
       [s.price.amount FOR s IN settings.subscriptions IF s.price.amount IS NOT NULL][1] AS pack_price,
       coalesce(list_sum([s.price.amount FOR s IN settings.subscriptions]), 0) AS list_price,
       CASE WHEN regexp_full_match(sub_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(sub_price) AS DECIMAL(18, 2)) END AS agreed_price
FROM societies
