-- uses: enriched_notices
SELECT * EXCLUDE (source_file) FROM enriched_notices
