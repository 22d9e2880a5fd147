WITH sightings AS (
    SELECT crawl_id, url, min(listed_at) AS listed_at,
           row_number() OVER (PARTITION BY url ORDER BY min(listed_at), crawl_id) = 1 AS is_new
    FROM notice_links
    GROUP BY crawl_id, url
)
SELECT crawl_id, min(listed_at) AS started_at, count(*) AS notices,
       count(*) FILTER (is_new) AS new_notices, avg((NOT is_new)::INT) AS known_share
FROM sightings
GROUP BY ALL
