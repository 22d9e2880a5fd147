-- uses: price_observations, states
SELECT coalesce(name, region) AS state,
       CASE index_code WHEN '10001' THEN 'All groups CPI'
                       WHEN '20001' THEN 'Food and non-alcoholic beverages'
                       ELSE index_code END AS index_category,
       time_period AS quarter, number AS cpi_index
FROM price_observations LEFT JOIN states ON code = region
