-- uses: feed_records, states, industries
WITH categories AS (
    SELECT 'retail' AS feed, code AS category, '[0-9]{4}-(0[1-9]|1[0-2])' AS pattern FROM industries
    UNION ALL
    SELECT 'cpi', unnest(['10001', '20001']), '[0-9]{4}-Q[1-4]'
), requested AS (
    SELECT *, unnest((SELECT list(code) FROM states)) AS region FROM categories
)
SELECT q.feed, q.region, q.category, count(time_period) AS observations,
       min(time_period) AS first_period, max(time_period) AS last_period,
       coalesce(min(time_period) < '2011', false) AS passed
FROM requested q
LEFT JOIN feed_records r
       ON r.feed = q.feed AND r.region = q.region
      AND if(r.feed = 'retail', industry, index_code) = category
      AND obs_value IS NOT NULL AND regexp_full_match(time_period, pattern)
GROUP BY ALL
