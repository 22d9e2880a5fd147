-- uses: price_observations
SELECT region, index_code, time_period AS quarter, max(number) AS cpi_index
FROM price_observations
WHERE region IS NOT NULL AND index_code IS NOT NULL AND number > 0
  AND regexp_full_match(time_period, '[0-9]{4}-Q[1-4]')
GROUP BY ALL
