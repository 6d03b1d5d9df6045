-- uses: company_facts
SELECT societyId, pack_name, pack_price::DOUBLE AS pack_price FROM company_facts
