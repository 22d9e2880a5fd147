-- uses: retail_observations
SELECT region, industry, month, max(number) AS turnover
FROM retail_observations
WHERE region IS NOT NULL AND industry IS NOT NULL AND month IS NOT NULL AND number >= 0
GROUP BY ALL
