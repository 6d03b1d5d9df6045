-- uses: fiscal_grid
SELECT societyName, societyId, mois, yearMonth,
       if(fiscal_year = '2022-2023', total, NULL)::DOUBLE AS fy_2022_2023,
       if(fiscal_year = '2023-2024', total, NULL)::DOUBLE AS fy_2023_2024,
       if(fiscal_year = '2024-2025', total, NULL)::DOUBLE AS fy_2024_2025,
       nullif(warning, 2) AS warning,
       if(fiscal_year <= '2024-2025', fiscal_year, NULL) AS "range"
FROM fiscal_grid
