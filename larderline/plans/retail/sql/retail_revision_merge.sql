-- uses: revised_turnover
SELECT * EXCLUDE (revisions_seen) FROM revised_turnover
