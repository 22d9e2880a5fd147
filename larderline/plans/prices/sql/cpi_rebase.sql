-- uses: cpi_clean
WITH bases AS (
    SELECT region, index_code, avg(cpi_index) AS base
    FROM cpi_clean
    WHERE quarter LIKE '2020-%'
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT cpi_clean.*, cpi_index / base * 100 AS rebased_index
FROM cpi_clean LEFT JOIN bases USING (region, index_code)
