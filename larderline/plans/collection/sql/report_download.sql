SELECT source_id, filename, url, description, if(path IS NULL, 'error', 'ok') AS status,
       octet_length(content) AS size_bytes,
       if(path IS NULL, 'no file was delivered under this name', NULL) AS error
FROM report_sources LEFT JOIN report_files ON path = filename
