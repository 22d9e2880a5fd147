-- The headline retail observations, with their month and number parsed.
SELECT *,
       CASE WHEN regexp_full_match(time_period, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN TRY_CAST(time_period || '-01' AS DATE) END AS month,
       CASE WHEN regexp_full_match(obs_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(obs_value AS DOUBLE))
            THEN TRY_CAST(obs_value AS DOUBLE) END AS number
FROM retail_obs
WHERE measure = 'M1' AND tsest = '20' AND freq = 'M'
