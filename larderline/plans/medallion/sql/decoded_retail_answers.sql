-- The silver rows of the retail feed's CSV answers, each with its file.
-- uses: retail_trade_bronze, states, industries
SELECT file_id, coalesce(states.name, region) AS state,
       coalesce(industries.name, industry) AS industry,
       CASE WHEN regexp_full_match(time_period, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN TRY_CAST(time_period || '-01' AS DATE) END AS month,
       obs_value AS turnover_millions, year(month)::INT AS year, quarter(month)::INT AS quarter
FROM retail_trade_bronze
LEFT JOIN states ON states.code = region
LEFT JOIN industries ON industries.code = industry
