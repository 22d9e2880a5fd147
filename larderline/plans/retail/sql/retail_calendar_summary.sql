-- uses: turnover_with_base
SELECT region, industry, month, turnover,
       avg(turnover) OVER (series RANGE INTERVAL 2 MONTH PRECEDING) AS avg_3m,
       avg(turnover) OVER (series RANGE INTERVAL 11 MONTH PRECEDING) AS avg_12m,
       (count(*) OVER (series RANGE INTERVAL 11 MONTH PRECEDING))::INT AS months_in_12m,
       yoy_pct
FROM turnover_with_base
WINDOW series AS (PARTITION BY region, industry ORDER BY month)
