-- uses: company_facts
SELECT societyId, sub_price, agreed_price::DOUBLE AS agreed_price FROM company_facts
