WITH booked AS (
    SELECT s._id AS societyId, i.type, i.price.amount,
           [code FOR code IN CASE WHEN i.type = 'hotel' THEN [s.settings.hotel.SAB]
                                  WHEN i.type = 'flight' THEN [s.settings.flight.sabre.vendor]
                                  WHEN i.type IN ('train', 'car') THEN s.corporateCodes END
            IF code IS NOT NULL] AS codes,
           coalesce(list_contains(codes, i.rateCode), false) AS negotiated
    FROM societies s JOIN trip_items i ON i.society._id = s.id
    WHERE s.status = 0 AND i.status = 'confirmed'
)
SELECT societyId, type, count(*) AS n_items, count(*) FILTER (negotiated) AS n_negotiated,
       n_negotiated / n_items AS usage,
       coalesce(sum(amount) FILTER (NOT negotiated), 0)::DOUBLE AS off_rate_amount
FROM booked
WHERE len(codes) > 0
GROUP BY societyId, type
