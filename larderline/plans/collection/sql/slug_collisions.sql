-- uses: listed_notices, recall_scrape
SELECT slug, list_sort(list(DISTINCT listed.url)) AS urls, kept.url AS kept_url
FROM listed_notices listed JOIN recall_scrape kept USING (slug)
GROUP BY ALL
HAVING count(DISTINCT listed.url) > 1
