-- uses: turnover_versions
WITH compared AS (
    SELECT released_at, turnover,
           lag(turnover) OVER (PARTITION BY region, industry, month
                               ORDER BY released_at NULLS FIRST, revision_id) AS previous
    FROM turnover_versions
)
SELECT released_at, count(*) AS revisions,
       count(*) FILTER (previous IS NULL AND turnover IS NOT NULL) AS added,
       count(*) FILTER (previous IS NOT NULL AND turnover IS NULL) AS withdrawn,
       count(*) FILTER (turnover > previous) AS raised,
       count(*) FILTER (turnover < previous) AS lowered,
       avg(turnover / nullif(previous, 0) - 1) * 100 AS mean_change_pct,
       avg(abs(turnover / nullif(previous, 0) - 1)) * 100 AS mean_absolute_change_pct
FROM compared
WHERE released_at IS NOT NULL
GROUP BY ALL
