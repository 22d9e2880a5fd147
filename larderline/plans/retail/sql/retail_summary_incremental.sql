-- A full rebuild from the revised figures. Rounding goes through decimal text, as Spark's does.
-- uses: revised_turnover
WITH framed AS (
    SELECT region, industry, month, turnover,
           list(turnover) OVER (series ROWS 2 PRECEDING) AS last_3,
           list(turnover) OVER (series ROWS 11 PRECEDING) AS last_12,
           nullif(lag(turnover, 12) OVER series, 0) AS base
    FROM revised_turnover
    WINDOW series AS (PARTITION BY region, industry ORDER BY month)
), averaged AS (
    -- Adding from the oldest row on, as Spark does, decides means that fall on a half alike.
    SELECT * EXCLUDE (last_3, last_12),
           list_reduce(last_3, lambda total, value: total + value) / len(last_3) AS mean_3,
           list_reduce(last_12, lambda total, value: total + value) / len(last_12) AS mean_12
    FROM framed
)
SELECT region, industry, month, turnover,
       round(mean_3::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS turnover_3m_avg,
       round(mean_12::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS turnover_12m_avg,
       round(((turnover - base) / base * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS yoy_growth_pct
FROM averaged
