-- uses: prices_with_base
WITH goods AS (
    SELECT region, quarter, (cpi_index - base_index) / base_index * 100 AS yoy_pct
    FROM prices_with_base
    WHERE index_code NOT IN ('10001', '20001') AND base_index IS NOT NULL
)
SELECT region, quarter, count(*) AS goods, count(*) FILTER (yoy_pct > 3) AS rising_fast,
       count(*) FILTER (yoy_pct < 0) AS falling, avg((yoy_pct > 3)::INT) * 100 AS rising_fast_pct
FROM goods
GROUP BY ALL
