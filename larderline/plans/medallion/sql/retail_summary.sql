-- Rounding goes through decimal text, as Spark's does.
-- uses: retail_turnover
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY month NULLS FIRST, turnover_millions NULLS FIRST) AS place
    FROM retail_turnover
), framed AS (
    SELECT * EXCLUDE (place),
           list(turnover_millions) FILTER (turnover_millions IS NOT NULL)
               OVER (series ROWS 2 PRECEDING) AS last_3,
           list(turnover_millions) FILTER (turnover_millions IS NOT NULL)
               OVER (series ROWS 11 PRECEDING) AS last_12,
           nullif(lag(turnover_millions, 12) OVER series, 0) AS base
    FROM numbered
    WINDOW series AS (PARTITION BY state, industry ORDER BY place)
), averaged AS (
    -- Adding from the oldest row on, as Spark does, decides means that fall on a half alike.
    SELECT * EXCLUDE (last_3, last_12),
           list_reduce(last_3, lambda total, value: total + value) / len(last_3) AS mean_3,
           list_reduce(last_12, lambda total, value: total + value) / len(last_12) AS mean_12
    FROM framed
)
SELECT * EXCLUDE (mean_3, mean_12, base),
       round(mean_3::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS turnover_3m_avg,
       round(mean_12::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS turnover_12m_avg,
       round(((turnover_millions - base) / base * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS yoy_growth_pct
FROM averaged
