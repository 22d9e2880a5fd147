-- The turnover of every quarter that has all three months.
-- uses: retail_clean
SELECT region, industry, strftime(month, '%Y-Q') || quarter(month) AS quarter,
       year(month) * 4 + quarter(month) AS period, sum(turnover ORDER BY month) AS turnover
FROM retail_clean
GROUP BY ALL
HAVING count(*) = 3
