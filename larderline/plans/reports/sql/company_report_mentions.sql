-- Looks for every company on every page, which suits only small inputs.
-- uses: food_recalls, page_terms
WITH companies AS (
    SELECT lower(array_to_string(regexp_extract_all(company, '[\p{L}\p{Nd}]+'), ' ')) AS name,
           count(DISTINCT source_url) AS recalls
    FROM food_recalls
    WHERE name != ''
    GROUP BY name
), texts AS (
    SELECT filename, page_number, ' ' || array_to_string(terms, ' ') || ' ' AS text FROM page_terms
)
SELECT name AS company, filename, count(*)::INT AS pages, min(page_number) AS first_page, recalls
FROM companies JOIN texts ON contains(text, ' ' || name || ' ')
GROUP BY ALL
