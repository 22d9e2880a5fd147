-- uses: retail_clean
WITH dated AS (
    SELECT *, year(month + INTERVAL 6 MONTH)::INT AS fiscal_year FROM retail_clean
)
SELECT a.region, a.industry, a.month, a.fiscal_year,
       sum(b.turnover) FILTER (b.fiscal_year = a.fiscal_year) AS ytd_turnover,
       (count(*) FILTER (b.fiscal_year = a.fiscal_year))::INT AS ytd_months,
       sum(b.turnover) FILTER (b.month <= a.month - INTERVAL 1 YEAR) AS prior_ytd_turnover
FROM dated a
JOIN dated b ON b.region = a.region AND b.industry = a.industry
            AND b.fiscal_year >= a.fiscal_year - 1 AND b.month <= a.month
GROUP BY a.region, a.industry, a.month, a.fiscal_year
