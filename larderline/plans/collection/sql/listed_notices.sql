-- Every link with its slug and the outcome of the last fetch of its url in the same crawl.
-- Reads the parsed pages, as the views notice_links (with listed_at) and notice_detail.
SELECT l.*, left(string_split(rtrim(l.url, '/'), '/')[-1], 200) AS slug,
       coalesce(full_text, '') AS full_text, publication_date,
       if(fetch_id IS NULL, 'not fetched', error) AS error
FROM notice_links l LEFT JOIN notice_detail d USING (crawl_id, url)
QUALIFY row_number() OVER (PARTITION BY listing_id, l.url ORDER BY fetched_at DESC, fetch_id DESC) = 1
