-- The headline price observations, with their number parsed.
SELECT *,
       CASE WHEN regexp_full_match(obs_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(obs_value AS DOUBLE))
            THEN TRY_CAST(obs_value AS DOUBLE) END AS number
FROM cpi_obs
WHERE measure = '1' AND tsest = '10' AND freq = 'Q'
