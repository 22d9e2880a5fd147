-- uses: csv_records
WITH headers AS (
    SELECT feed, fetched_at, fields, count(*) OVER (PARTITION BY feed) AS files
    FROM csv_records
    WHERE record = 1
)
SELECT feed, column_name, count(*) AS files_with, max(files) - count(*) AS files_without,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       column_name IN ('REGION', 'TIME_PERIOD', 'OBS_VALUE')
           OR (feed, column_name) IN (('retail', 'INDUSTRY'), ('cpi', 'INDEX')) AS required
FROM (SELECT *, unnest(list_distinct(fields)) AS column_name FROM headers)
GROUP BY feed, column_name
