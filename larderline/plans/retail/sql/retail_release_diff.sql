-- uses: retail_revision_history
WITH published AS (
    SELECT * FROM (
        SELECT *, unnest([TIMESTAMPTZ '2026-02-01 00:00:00Z', TIMESTAMPTZ '2026-05-01 00:00:00Z']) AS as_of,
               unnest(['old', 'new']) AS side
        FROM retail_revision_history
    )
    WHERE coalesce(valid_from < as_of, true) AND coalesce(valid_to >= as_of, true)
), compared AS (
    SELECT region, industry, month, max(turnover) FILTER (side = 'old') AS old_turnover,
           max(turnover) FILTER (side = 'new') AS new_turnover
    FROM published
    GROUP BY ALL
)
SELECT region, industry, month,
       CASE WHEN old_turnover IS NULL THEN 'added' WHEN new_turnover IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_turnover, new_turnover
FROM compared
WHERE old_turnover IS DISTINCT FROM new_turnover
