-- uses: turnover_with_base
SELECT region, industry, month, turnover - base AS change,
       (turnover - base) / nullif(sum(base) OVER market, 0) * 100 AS contribution_points,
       (sum(turnover) OVER market / nullif(sum(base) OVER market, 0) - 1) * 100 AS region_yoy_pct
FROM turnover_with_base
WHERE base IS NOT NULL
WINDOW market AS (PARTITION BY region, month)
