-- uses: billed_companies
SELECT *, unnest(range(1, 13))::INT AS month_number FROM billed_companies
