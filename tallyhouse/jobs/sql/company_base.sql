-- uses: company_facts
SELECT societyId, id, societyName, status, sub_price, fceCode, createdAt, salesName, fullVoucher,
       pack_name, pack_price::DOUBLE AS pack_price, settings.flight.bluebizz, settings.config.ssoConnect
FROM company_facts
WHERE status = 0
