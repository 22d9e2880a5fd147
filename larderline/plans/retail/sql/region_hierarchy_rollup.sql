-- uses: retail_clean
WITH RECURSIVE parents AS (
    SELECT code, parent_code FROM standard_codes WHERE dimension = 'REGION'
    UNION ALL
    SELECT code, parent_code FROM detail_codes
    WHERE dimension = 'REGION' AND code NOT IN (SELECT code FROM standard_codes WHERE dimension = 'REGION')
), ancestry AS (
    SELECT region, region AS ancestor FROM retail_clean
    UNION
    SELECT region, parent_code FROM ancestry JOIN parents ON code = ancestor WHERE parent_code IS NOT NULL
)
SELECT ancestor AS region, industry, year(month)::INT AS year, sum(turnover) AS turnover,
       count(DISTINCT ancestry.region) AS regions
FROM retail_clean JOIN ancestry USING (region)
GROUP BY ALL
