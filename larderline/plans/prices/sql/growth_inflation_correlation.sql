-- uses: quarterly_turnover, prices_with_base
WITH growths AS (
    SELECT this.region, this.industry, this.period, this.turnover / earlier.turnover AS growth,
           unnest([0, 1, 2, 3, 4]) AS lag_quarters
    FROM quarterly_turnover this
    JOIN quarterly_turnover earlier
      ON earlier.region = this.region AND earlier.industry = this.industry
     AND earlier.period = this.period - 4 AND earlier.turnover > 0
), paired AS (
    SELECT g.*, cpi_index / base_index AS inflation
    FROM growths g
    JOIN prices_with_base p ON p.region = g.region AND p.period = g.period - lag_quarters
    WHERE index_code = '20001' AND base_index IS NOT NULL
)
SELECT region, industry, lag_quarters, count(*)::INT AS pairs,
       if(count(DISTINCT growth) > 1 AND count(DISTINCT inflation) > 1, corr(growth, inflation), NULL)
           AS correlation
FROM paired
GROUP BY ALL
HAVING count(*) >= 8
