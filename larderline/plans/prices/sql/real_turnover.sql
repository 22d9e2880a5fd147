-- uses: quarterly_turnover, cpi_clean
WITH deflated AS (
    SELECT q.*, cpi_index, turnover * 100 / cpi_index AS real_turnover
    FROM quarterly_turnover q
    LEFT JOIN cpi_clean c ON c.region = q.region AND c.quarter = q.quarter
                         AND c.index_code = if(q.industry = '20', '20001', '10001')
)
SELECT this.region, this.industry, this.quarter, this.turnover AS nominal_turnover, this.cpi_index,
       this.real_turnover, this.real_turnover / nullif(earlier.real_turnover, 0) AS real_yoy_ratio
FROM deflated this
LEFT JOIN deflated earlier
       ON earlier.region = this.region AND earlier.industry = this.industry
      AND earlier.period = this.period - 4
