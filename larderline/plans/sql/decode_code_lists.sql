SELECT measure, tsest,
       region, coalesce(sr.label, dr.label, region) AS region_label,
       industry, coalesce(si.label, di.label, industry) AS industry_label,
       time_period, obs_value
FROM retail_obs
LEFT JOIN standard_codes sr ON sr.dimension = 'REGION' AND sr.code = region
LEFT JOIN detail_codes dr ON dr.dimension = 'REGION' AND dr.code = region
LEFT JOIN standard_codes si ON si.dimension = 'INDUSTRY' AND si.code = industry
LEFT JOIN detail_codes di ON di.dimension = 'INDUSTRY' AND di.code = industry
