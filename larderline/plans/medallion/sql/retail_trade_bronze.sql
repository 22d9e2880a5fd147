-- uses: feed_records
SELECT file_id, region, industry, time_period, obs_value, obs_status, obs_comment
FROM feed_records
WHERE feed = 'retail'
