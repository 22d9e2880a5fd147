-- uses: turnover_with_base
WITH ended AS (
    SELECT *, max(month) OVER (PARTITION BY region, industry) AS last_month FROM turnover_with_base
), runs AS (
    SELECT *, month - to_months((row_number() OVER (PARTITION BY region, industry ORDER BY month))::INT)
              AS run
    FROM ended
    WHERE turnover < base
)
SELECT region, industry, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS months,
       min(yoy_pct) AS worst_yoy_pct, max(month) = max(last_month) AS ongoing
FROM runs
GROUP BY region, industry, run
HAVING count(*) >= 3
