-- The exact numbers that the sketches estimate.
SELECT period, count(*) AS observations, count(DISTINCT (region, industry)) AS series
FROM (
    SELECT region, industry, unnest([time_period, left(time_period, 4), 'all']) AS period
    FROM retail_obs
    WHERE region IS NOT NULL AND industry IS NOT NULL
      AND regexp_full_match(time_period, '[0-9]{4}-(0[1-9]|1[0-2])')
)
GROUP BY period
