-- uses: food_recalls
WITH tagged AS (
    SELECT unnest(string_split(coalesce(nullif(affected_states, ''), 'NONE'), ', ')) AS state,
           date_trunc('month', recall_date)::DATE AS month, source_url
    FROM food_recalls
), counts AS (
    SELECT state, month, count(DISTINCT source_url) AS recalls FROM tagged GROUP BY ALL
)
SELECT *, (SELECT sum(b.recalls)::BIGINT FROM counts b
           WHERE b.state = a.state AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
          ) AS recalls_12m
FROM counts a
