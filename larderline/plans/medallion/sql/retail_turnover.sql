-- uses: retail_observations, states, industries
SELECT coalesce(states.name, region) AS state, coalesce(industries.name, industry) AS industry,
       month, number AS turnover_millions, year(month)::INT AS year, quarter(month)::INT AS quarter
FROM retail_observations
LEFT JOIN states ON states.code = region
LEFT JOIN industries ON industries.code = industry
