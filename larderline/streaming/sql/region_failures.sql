-- uses: retail_observations
WITH checked AS (
    SELECT region, unnest([
               {'expectation': 'valid_obs_value', 'met': number IS NOT NULL},
               {'expectation': 'valid_turnover', 'met': number >= 0},
               {'expectation': 'valid_time_period', 'met': time_period IS NOT NULL},
               {'expectation': 'valid_region', 'met': region IS NOT NULL},
               {'expectation': 'valid_industry', 'met': industry IS NOT NULL}], recursive := true)
    FROM retail_observations
)
SELECT region, expectation, count(*) AS total, count(*) FILTER (met IS NOT TRUE) AS failed
FROM checked
GROUP BY ALL
