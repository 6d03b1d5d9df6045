-- uses: company_facts
SELECT pack_name, count(*) AS n_companies, count(sub_price) - count(agreed_price) AS n_unreadable,
       sum(list_price)::DOUBLE AS list_total, coalesce(sum(agreed_price), 0)::DOUBLE AS agreed_total,
       count(*) FILTER (agreed_price < list_price) AS n_discounted
FROM company_facts
WHERE status = 0
GROUP BY pack_name
