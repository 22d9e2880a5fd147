-- uses: retail_clean
WITH trends AS (
    SELECT a.region, a.industry, a.month, a.turnover,
           sum(b.turnover * if(abs(date_diff('month', a.month, b.month)) = 6, 0.5, 1)) / 12 AS trend
    FROM retail_clean a
    JOIN retail_clean b ON b.region = a.region AND b.industry = a.industry
                       AND b.month BETWEEN a.month - INTERVAL 6 MONTH AND a.month + INTERVAL 6 MONTH
    GROUP BY a.region, a.industry, a.month, a.turnover
    HAVING count(*) = 13
), medians AS (
    SELECT region, industry, month(month)::INT AS month_of_year, count(*)::INT AS ratios,
           median(turnover / trend) AS middle
    FROM trends
    WHERE trend > 0
    GROUP BY ALL
)
SELECT region, industry, month_of_year, ratios,
       middle / nullif(avg(middle) OVER (PARTITION BY region, industry), 0) AS seasonal_index
FROM medians
QUALIFY count(*) OVER (PARTITION BY region, industry) = 12
