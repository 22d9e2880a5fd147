-- Reads the parsed pages, as the view notice_detail.
SELECT left(string_split(rtrim(url, '/'), '/')[-1], 200) AS slug,
       fetch_id, url, full_text, publication_date, error,
       min(fetched_at) OVER (PARTITION BY slug) AS first_fetched_at,
       count(*) OVER (PARTITION BY slug) AS writes
FROM notice_detail
QUALIFY row_number() OVER (PARTITION BY slug ORDER BY fetched_at DESC, fetch_id DESC) = 1
