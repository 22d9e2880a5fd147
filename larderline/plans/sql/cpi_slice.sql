-- uses: price_observations, states
SELECT region, index_code, time_period, obs_value, obs_status
FROM price_observations
WHERE region IN (SELECT code FROM states)
  AND index_code IN ('10001', '20001')
  AND regexp_full_match(time_period, '[0-9]{4}-Q[1-4]')
  AND time_period >= '2010-Q1'
