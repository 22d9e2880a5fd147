-- uses: notice_objects
WITH counted AS (
    SELECT path, taken, if(taken, len(objects), NULL) AS objects,
           if(taken, len(list_filter(objects, lambda item: (item ->> 'url') IS NOT NULL)), NULL) AS urls
    FROM notice_objects
)
SELECT path,
       CASE WHEN NOT taken THEN 'skipped' WHEN objects IS NULL THEN 'malformed'
            WHEN urls = 0 THEN 'no_url' ELSE 'read' END AS outcome,
       coalesce(objects, 0)::INT AS records, coalesce(urls, 0)::INT AS kept
FROM counted
