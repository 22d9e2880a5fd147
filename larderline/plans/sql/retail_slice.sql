-- uses: retail_observations, states, industries
SELECT region, industry, time_period, obs_value, obs_status
FROM retail_observations
WHERE region IN (SELECT code FROM states)
  AND industry IN (SELECT code FROM industries)
  AND month >= DATE '2010-01-01'
