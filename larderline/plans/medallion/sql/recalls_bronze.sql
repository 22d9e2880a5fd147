-- uses: notice_objects
SELECT notice ->> 'url' AS url, notice ->> 'title' AS title, notice ->> 'full_text' AS full_text,
       notice ->> 'publication_date' AS publication_date, notice ->> 'error' AS error,
       path AS source_file
FROM (SELECT path, unnest(objects) AS notice FROM notice_objects WHERE taken)
WHERE url IS NOT NULL
