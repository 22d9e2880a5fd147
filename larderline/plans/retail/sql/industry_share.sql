-- uses: retail_clean
SELECT *, sum(turnover) OVER market AS region_total,
       turnover / nullif(sum(turnover) OVER market, 0) * 100 AS share_pct,
       (rank() OVER (market ORDER BY turnover DESC))::INT AS share_rank
FROM retail_clean
WINDOW market AS (PARTITION BY region, month)
