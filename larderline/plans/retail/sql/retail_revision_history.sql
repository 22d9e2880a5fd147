-- uses: turnover_versions
SELECT region, industry, month, (row_number() OVER figure)::INT AS version, turnover, revision_id,
       released_at AS valid_from, lead(released_at) OVER figure AS valid_to
FROM turnover_versions
WINDOW figure AS (PARTITION BY region, industry, month ORDER BY released_at NULLS FIRST, revision_id)
