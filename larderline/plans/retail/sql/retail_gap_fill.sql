-- uses: retail_clean
WITH calendar AS (
    SELECT region, industry,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM retail_clean
    GROUP BY region, industry
)
SELECT c.region, c.industry, c.month,
       if(a.month = c.month, a.turnover,
          a.turnover + (b.turnover - a.turnover) * date_diff('month', a.month, c.month)
                                                 / date_diff('month', a.month, b.month)) AS turnover,
       a.month != c.month AS filled
FROM calendar c
ASOF JOIN retail_clean a ON a.region = c.region AND a.industry = c.industry AND a.month <= c.month
ASOF JOIN retail_clean b ON b.region = c.region AND b.industry = c.industry AND b.month >= c.month
