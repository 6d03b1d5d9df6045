SELECT societyId, (place - 1)::INT AS place, s.name, s.price.amount::DOUBLE AS amount
FROM (
    SELECT _id AS societyId, unnest(settings.subscriptions) AS s,
           generate_subscripts(settings.subscriptions, 1) AS place
    FROM societies
)
