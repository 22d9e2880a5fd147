-- Compares every pair of names, character by character, which suits only small inputs.
-- uses: food_recalls
WITH RECURSIVE named AS (
    SELECT regexp_replace(lower(company), '[^\p{L}\p{Nd}]', '', 'g') AS name, source_url
    FROM food_recalls
    WHERE name != ''
), names AS (
    SELECT DISTINCT name FROM named
), pairs AS (
    SELECT a.name AS longer, b.name AS shorter
    FROM names a JOIN names b ON length(a.name) - length(b.name) IN (0, 1)
    WHERE (a.name[1] = b.name[1] OR a.name[-1] = b.name[-1] OR length(a.name) = 1)
      AND list_bool_or(list_transform(range(1, length(a.name) + 1), lambda i:
              left(a.name, i - 1) || substr(a.name, i + 1)
              = if(length(a.name) > length(b.name), b.name, left(b.name, i - 1) || substr(b.name, i + 1))))
), links AS (
    SELECT longer AS here, shorter AS there FROM pairs UNION SELECT shorter, longer FROM pairs
), reach AS (
    SELECT name, name AS other FROM names
    UNION
    SELECT name, there FROM reach JOIN links ON here = other
)
SELECT reach.name, min(other) AS group_name, count(DISTINCT other) AS group_size,
       count(DISTINCT source_url) AS group_recalls
FROM reach JOIN named ON named.name = other
GROUP BY ALL
