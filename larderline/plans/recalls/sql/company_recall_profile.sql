-- uses: food_recalls
WITH named AS (
    SELECT trim(regexp_replace(lower(company), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS company,
           recall_date, source_url, affected_states
    FROM food_recalls
), spaced AS (
    SELECT *, recall_date - lag(recall_date) OVER (PARTITION BY company ORDER BY recall_date) AS gap
    FROM named
    WHERE company != ''
)
SELECT company, count(DISTINCT source_url) AS recalls, min(recall_date) AS first_recall,
       max(recall_date) AS last_recall, min(nullif(gap, 0))::INT AS shortest_gap_days,
       list_sort(list_distinct(flatten(list(regexp_extract_all(affected_states, '[A-Z]+'))))) AS states
FROM spaced
GROUP BY company
