-- uses: turnover_with_base
SELECT region, month,
       (row_number() OVER (PARTITION BY region, month ORDER BY yoy_pct DESC, industry))::INT AS place,
       industry, turnover, yoy_pct
FROM turnover_with_base
WHERE base > 0
QUALIFY place <= 5
