-- uses: page_terms
SELECT term, filename, count(*) AS occurrences, list_sort(list(DISTINCT page_number)) AS page_numbers,
       count(*) OVER (PARTITION BY term) AS files_with_term
FROM (SELECT *, unnest(terms) AS term FROM page_terms)
GROUP BY term, filename
