-- uses: retail_observations
WITH months AS (
    SELECT region, industry, month, count(*) AS copies,
           date_diff('month', month, lead(month) OVER (PARTITION BY region, industry ORDER BY month)) - 1
               AS gap
    FROM retail_observations
    GROUP BY region, industry, month
)
SELECT region, industry, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (month IS NULL), 0)::BIGINT AS bad_periods,
       min(month) AS first_month, max(month) AS last_month,
       (count(month) FILTER (copies > 1))::INT AS repeated_months,
       coalesce(date_diff('month', min(month), max(month)) + 1 - count(month), 0)::INT AS missing_months,
       coalesce(max(gap), 0)::INT AS longest_gap
FROM months
GROUP BY region, industry
