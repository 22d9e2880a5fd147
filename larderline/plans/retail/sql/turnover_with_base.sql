-- Every clean row with the turnover of the same month a year earlier.
-- uses: retail_clean
SELECT this.*, earlier.turnover AS base,
       (this.turnover - earlier.turnover) / nullif(earlier.turnover, 0) * 100 AS yoy_pct
FROM retail_clean this
LEFT JOIN retail_clean earlier
       ON earlier.region = this.region AND earlier.industry = this.industry
      AND earlier.month = this.month - INTERVAL 1 YEAR
