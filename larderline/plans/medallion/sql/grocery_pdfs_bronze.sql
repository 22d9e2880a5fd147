-- Leaves out where and when the files were landed.
SELECT path AS filename, octet_length(content) AS length, content
FROM report_files
WHERE regexp_full_match(path, '[^_./][^/]*[.]pdf') AND length > 0
