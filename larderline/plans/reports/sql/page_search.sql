-- uses: page_terms
WITH sized AS (
    SELECT *, count(*) OVER () AS pages, len(terms) / avg(len(terms)) OVER () AS relative_length
    FROM page_terms
), hits AS (
    SELECT term, filename, page_number, pages, relative_length, count(*)::DOUBLE AS f,
           (count(*) OVER (PARTITION BY term))::DOUBLE AS n
    FROM (SELECT *, unnest(terms) AS term FROM sized)
    GROUP BY term, filename, page_number, pages, relative_length
), searches AS (
    SELECT DISTINCT code, lower(unnest(regexp_extract_all(label, '[\p{L}\p{Nd}]+'))) AS term
    FROM standard_codes
    WHERE dimension = 'INDEX'
), scored AS (
    SELECT code AS index_code, filename, page_number,
           sum(ln(1 + (pages - n + 0.5) / (n + 0.5)) * f * 2.2
               / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM hits JOIN searches USING (term)
    GROUP BY ALL
)
SELECT index_code,
       (row_number() OVER (PARTITION BY index_code ORDER BY round(score, 9) DESC, filename, page_number))::INT
           AS place,
       filename, page_number, score
FROM scored
QUALIFY place <= 10
