-- uses: retail_clean, seasonal_indices
WITH adjusted AS (
    SELECT c.*, seasonal_index, turnover / nullif(seasonal_index, 0) AS adjusted_turnover
    FROM retail_clean c
    LEFT JOIN seasonal_indices s
           ON s.region = c.region AND s.industry = c.industry AND month_of_year = month(c.month)
)
SELECT this.*,
       (this.adjusted_turnover / nullif(earlier.adjusted_turnover, 0) - 1) * 100 AS monthly_change_pct
FROM adjusted this
LEFT JOIN adjusted earlier
       ON earlier.region = this.region AND earlier.industry = this.industry
      AND earlier.month = this.month - INTERVAL 1 MONTH
