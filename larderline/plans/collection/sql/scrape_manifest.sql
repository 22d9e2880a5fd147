-- Leaves out the time of the run.
-- uses: listed_notices
SELECT p.crawl_id, 'https://recalls.example/food-recalls/recalls' AS source,
       count(DISTINCT listing_id) AS pages, count(slug) AS total_recalls, count(error) AS errors
FROM listing_pages p LEFT JOIN listed_notices USING (listing_id)
GROUP BY ALL
