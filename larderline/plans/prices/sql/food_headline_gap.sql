-- uses: prices_with_base
SELECT region, quarter,
       max((cpi_index - base_index) / base_index * 100) FILTER (index_code = '20001') AS food_yoy_pct,
       max((cpi_index - base_index) / base_index * 100) FILTER (index_code = '10001') AS all_groups_yoy_pct,
       food_yoy_pct - all_groups_yoy_pct AS gap_points
FROM prices_with_base
WHERE index_code IN ('10001', '20001')
GROUP BY region, quarter
