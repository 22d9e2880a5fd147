-- Every notice file, whether ingest takes it, and its JSON objects (null if it is malformed).
WITH listed AS (
    SELECT path, modified_at,
           regexp_full_match(path, '[^_./][^/]*\.json') AS taken,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM notice_files
)
SELECT path, modified_at, taken,
       if(len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items), items, NULL)
           AS objects
FROM listed
