-- uses: retail_clean
SELECT region, month,
       max(turnover) FILTER (industry = '20') AS food,
       max(turnover) FILTER (industry = '41') AS clothing,
       max(turnover) FILTER (industry = '42') AS department_stores,
       max(turnover) FILTER (industry = '43') AS household_goods,
       max(turnover) FILTER (industry = '44') AS other_retailing,
       max(turnover) FILTER (industry = '45') AS cafes,
       sum(turnover) FILTER (industry NOT IN ('20', '41', '42', '43', '44', '45')) AS remaining
FROM retail_clean
GROUP BY ALL
