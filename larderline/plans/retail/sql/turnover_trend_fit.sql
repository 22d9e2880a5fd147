-- uses: retail_clean
WITH points AS (
    SELECT region, industry, ln(turnover) AS y, date_diff('month', DATE '2020-01-01', month) AS x
    FROM retail_clean
    WHERE turnover > 0
), lines AS (
    SELECT region, industry, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 24
)
SELECT region, industry, count(*)::INT AS observations, exp(12 * slope) AS annual_factor,
       exp(intercept + slope * max(x)) AS fitted_last,
       exp(sqrt(avg(pow(y - intercept - slope * x, 2)))) AS residual_factor
FROM points JOIN lines USING (region, industry)
GROUP BY region, industry, slope, intercept
