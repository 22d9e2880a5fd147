-- Reads the parsed pages, as the view notice_detail.
WITH placed AS (
    SELECT *, error IS NULL AND full_text != '' AS good, count(*) OVER (PARTITION BY url) AS fetches,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) - 1 AS later
    FROM notice_detail
)
SELECT url, if(good, fetch_id, NULL) AS fetch_id, if(good, full_text, NULL) AS full_text,
       if(good, publication_date, NULL) AS publication_date, if(good, later, fetches) AS bad_since
FROM placed
QUALIFY row_number() OVER (PARTITION BY url ORDER BY good DESC, later) = 1
