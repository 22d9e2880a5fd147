SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS fetches,
       count(*) FILTER (fetch_error IS NOT NULL OR http_status >= 400) AS errors,
       errors / fetches AS error_rate
FROM notice_pages
GROUP BY window_start
