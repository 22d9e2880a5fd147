-- The months of 2025 that get a forecast, with their outcome and that of the year before.
-- uses: retail_clean
WITH established AS (
    SELECT region, industry
    FROM retail_clean
    WHERE year(month) < 2025
    GROUP BY ALL
    HAVING count(*) >= 36 AND count(*) FILTER (year(month) = 2024) = 12
), baselines AS (
    SELECT region, industry, (month + INTERVAL 1 YEAR)::DATE AS month, turnover AS baseline
    FROM retail_clean JOIN established USING (region, industry)
    WHERE year(retail_clean.month) = 2024
)
SELECT region, industry, month, turnover AS actual, baseline
FROM baselines LEFT JOIN retail_clean USING (region, industry, month)
