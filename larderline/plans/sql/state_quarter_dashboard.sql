-- uses: retail_clean, cpi_clean, food_recalls, states
WITH sales AS (
    SELECT abbreviation AS state, strftime(month, '%Y-Q') || quarter(month) AS quarter,
           sum(turnover) AS food_turnover, count(*) AS months
    FROM retail_clean JOIN states ON code = region
    WHERE industry = '20'
    GROUP BY ALL
), prices AS (
    SELECT abbreviation AS state, quarter, cpi_index AS food_cpi
    FROM cpi_clean JOIN states ON code = region
    WHERE index_code = '20001'
), notices AS (
    SELECT abbreviation AS state, strftime(recall_date, '%Y-Q') || quarter(recall_date) AS quarter,
           count(DISTINCT source_url) AS urls
    FROM food_recalls JOIN states ON list_contains(string_split(affected_states, ', '), abbreviation)
    WHERE recall_date IS NOT NULL
    GROUP BY ALL
)
SELECT state, quarter, food_turnover, coalesce(months, 0)::INT AS months_reported, food_cpi,
       coalesce(urls, 0) AS recalls
FROM sales FULL JOIN prices USING (state, quarter) FULL JOIN notices USING (state, quarter)
