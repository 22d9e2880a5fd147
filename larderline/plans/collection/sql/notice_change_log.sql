-- Reads the parsed pages, as the view notice_detail.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS place,
           row_number() OVER (PARTITION BY url, full_text ORDER BY fetched_at, fetch_id) AS repeat
    FROM notice_detail
    WHERE error IS NULL AND full_text != ''
), runs AS (
    SELECT url, full_text, min(place) AS start, min(fetched_at) AS valid_from, count(*) AS fetches
    FROM placed
    GROUP BY url, full_text, place - repeat
)
SELECT url, (row_number() OVER notice)::INT AS version, full_text, valid_from,
       lead(valid_from) OVER notice AS valid_to, fetches
FROM runs
WINDOW notice AS (PARTITION BY url ORDER BY start)
