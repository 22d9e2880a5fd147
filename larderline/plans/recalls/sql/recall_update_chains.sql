-- uses: recalls_bronze
WITH RECURSIVE notices AS (
    SELECT DISTINCT url FROM recalls_bronze
), replacements AS (
    SELECT lines.url AS newer, notices.url AS older
    FROM (SELECT url, unnest(string_split(full_text, chr(10))) AS line FROM recalls_bronze) lines
    JOIN notices ON line = 'Replaces notice ' || notices.url AND notices.url != lines.url
), links AS (
    SELECT newer AS here, older AS there FROM replacements UNION SELECT older, newer FROM replacements
), reach AS (
    SELECT url, url AS other FROM notices
    UNION
    SELECT url, there FROM reach JOIN links ON here = other
)
SELECT url, min(other) AS case_url, count(*) AS case_size,
       url NOT IN (SELECT older FROM replacements) AS is_current
FROM reach
GROUP BY url
