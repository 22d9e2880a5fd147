-- uses: feed_records
SELECT file_id, region, index_code, time_period, obs_value, obs_status, obs_comment
FROM feed_records
WHERE feed = 'cpi'
