SELECT _id AS societyId, settings.flight.bluebizz, settings.flight.sabre.vendor AS flights,
       settings.hotel.SAB AS hotel, settings.config.ssoConnect, settings.amex.cardHolderName AS amex
FROM societies
