-- uses: listed_notices
SELECT slug, url, title, full_text, publication_date, error
FROM listed_notices
QUALIFY row_number() OVER (PARTITION BY slug ORDER BY listed_at DESC, listing_id DESC, position DESC) = 1
