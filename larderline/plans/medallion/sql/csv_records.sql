-- The non-blank CSV records of every successful answer, split into fields. Record 1 is the header.
WITH answers AS (
    SELECT file_id, feed, fetched_at,
           list_filter(
               regexp_extract_all(
                   regexp_replace(body, '^\x{FEFF}', ''),
                   '("([^"]|"")*")?[^,\r\n]*(,("([^"]|"")*")?[^,\r\n]*)*'),
               lambda line: NOT regexp_full_match(line, '[ \t]*')) AS lines
    FROM feed_files
    WHERE http_status = 200
), numbered AS (
    SELECT file_id, feed, fetched_at, generate_subscripts(lines, 1) AS record, unnest(lines) AS line
    FROM answers
)
SELECT file_id, feed, fetched_at, record,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: if(field ^@ '"', replace(field[2:-2], '""', '"'), field)) AS fields
FROM numbered
