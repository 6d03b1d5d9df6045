-- uses: company_facts
SELECT societyId, societyName, settings.hotel.SAB AS hotel, settings.flight.sabre.vendor AS flights,
       to_json(corporateCodes)::VARCHAR AS corporateCodes
FROM company_facts
WHERE status = 0 AND NOT contains(lower(coalesce(name, '')), 'excluded')
