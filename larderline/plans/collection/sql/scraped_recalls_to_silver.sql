-- uses: recall_scrape, states
WITH dated AS (
    SELECT *, regexp_extract(publication_date,
                             '(?s)^\s*([0-9]{4})(?:-([0-9][0-9]?)(?:-([0-9][0-9]?)(?:[T ].*)?)?)?\s*$',
                             ['y', 'm', 'd']) AS parts
    FROM recall_scrape
)
SELECT TRY_CAST(nullif(parts.y, '') || '-' || coalesce(nullif(parts.m, ''), '1')
                                    || '-' || coalesce(nullif(parts.d, ''), '1') AS DATE) AS recall_date,
       regexp_extract(title, '^(.+?)\s*[-–]\s*', 1) AS company,
       regexp_extract(title, '[-–]\s*(.+)$', 1) AS product_name,
       title AS recall_title, full_text AS description, url AS source_url,
       (SELECT coalesce(string_agg(abbreviation, ', ' ORDER BY code), '')
        FROM states
        WHERE contains(full_text, abbreviation) OR contains(lower(full_text), lower(name))
       ) AS affected_states
FROM dated
