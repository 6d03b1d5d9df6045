-- uses: monthly_totals
SELECT societyId, fiscal_year, yearMonth, total::DOUBLE AS totalAmount, n_bills,
       sum(total) OVER years::DOUBLE AS year_spend,
       if(sum(total) OVER years > 0, total / sum(total) OVER years, NULL) AS share
FROM monthly_totals
WINDOW years AS (PARTITION BY societyId, fiscal_year)
QUALIFY row_number() OVER (years ORDER BY total DESC, month) = 1
