-- uses: retail_clean
SELECT region, industry, year, sum(turnover) AS turnover, count(*) AS observations,
       count(DISTINCT series) AS series_count
FROM (SELECT *, year(month)::INT AS year, (region, industry) AS series FROM retail_clean)
GROUP BY CUBE (region, industry, year)
HAVING count(*) > 0
