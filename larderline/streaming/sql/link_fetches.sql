-- Reads the parsed listings, as the view notice_links (with listed_at).
SELECT listing_id, l.url, listed_at, fetch_id,
       (epoch_us(fetched_at) - epoch_us(listed_at)) / 1e6 AS delay_seconds
FROM notice_links l
LEFT JOIN notice_pages f
       ON f.crawl_id = l.crawl_id AND f.url = l.url
      AND fetch_error IS NULL AND coalesce(http_status, 0) < 400
      AND epoch_us(fetched_at) - epoch_us(listed_at) BETWEEN 0 AND 3600e6
QUALIFY row_number() OVER (PARTITION BY listing_id, l.url ORDER BY fetched_at, fetch_id) = 1
