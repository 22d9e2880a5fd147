-- Bars are put around every character that is no part of a word, so a whole word stands between bars.
-- uses: food_recalls, states
WITH barred AS (
    SELECT source_url, string_split(affected_states, ', ') AS tagged,
           '|' || regexp_replace(description, '([^\p{L}\p{Nd}])', '|\1|', 'g') || '|' AS text
    FROM food_recalls
), checked AS (
    SELECT *, (SELECT coalesce(list(abbreviation ORDER BY code), [])
               FROM states
               WHERE contains(text, '|' || abbreviation || '|')
                  OR contains(lower(text), '|' || replace(lower(name), ' ', '| |') || '|')) AS named
    FROM barred
)
SELECT source_url, array_to_string(named, ', ') AS affected_states,
       array_to_string(list_filter(tagged, lambda tag: NOT list_contains(named, tag)), ', ')
           AS dropped_states
FROM checked
