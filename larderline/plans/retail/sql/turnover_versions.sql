-- The clean figures and the distinct valid revisions. A null turnover is a delete.
-- uses: retail_clean
SELECT *, NULL::BIGINT AS revision_id, NULL::TIMESTAMPTZ AS released_at FROM retail_clean
UNION
SELECT region, industry, TRY_CAST(time_period || '-01' AS DATE),
       if(change_kind = 'upsert', TRY_CAST(obs_value AS DOUBLE), NULL), revision_id, released_at
FROM retail_revisions
WHERE region IS NOT NULL AND industry IS NOT NULL
  AND regexp_full_match(time_period, '[0-9]{4}-(0[1-9]|1[0-2])')
  AND (change_kind = 'delete'
       OR change_kind = 'upsert'
          AND regexp_full_match(obs_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(obs_value AS DOUBLE)) AND TRY_CAST(obs_value AS DOUBLE) >= 0)
