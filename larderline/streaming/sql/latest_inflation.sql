-- uses: prices_with_base
SELECT region, index_code, quarter, cpi_index, (cpi_index - base_index) / base_index * 100 AS yoy_pct
FROM prices_with_base
QUALIFY quarter = max(quarter) OVER (PARTITION BY region, index_code)
