-- uses: feed_records
SELECT feed, region, if(feed = 'retail', industry, index_code) AS category, time_period,
       count(DISTINCT file_id) AS files, min(obs_value) AS lowest, max(obs_value) AS highest
FROM feed_records
WHERE region IS NOT NULL AND category IS NOT NULL AND time_period IS NOT NULL
  AND obs_value IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT obs_value) > 1
