-- The figures after all revisions, with the number of revisions that each has had.
-- uses: turnover_versions
SELECT region, industry, month, turnover, revision_id, count(revision_id) OVER figure AS revisions_seen
FROM turnover_versions
WINDOW figure AS (PARTITION BY region, industry, month)
QUALIFY row_number() OVER (figure ORDER BY released_at DESC NULLS LAST, revision_id DESC) = 1
    AND turnover IS NOT NULL
