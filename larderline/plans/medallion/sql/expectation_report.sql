-- Reads the extracted pages, as the view grocery_documents.
-- uses: retail_trade_bronze, cpi_food_bronze, food_recalls
WITH met(dataset, expectation, total, passed) AS (
    SELECT 'retail_trade_bronze', unnest(['valid_obs_value', 'valid_time_period', 'valid_region']),
           count(*), unnest([count(obs_value), count(time_period), count(region)])
    FROM retail_trade_bronze
    UNION ALL
    SELECT 'retail_turnover', unnest(['valid_state', 'valid_industry', 'valid_turnover']),
           count(*), unnest([count(region), count(industry), count(*) FILTER (obs_value >= 0)])
    FROM retail_trade_bronze
    UNION ALL
    SELECT 'cpi_food_bronze', unnest(['valid_obs_value', 'valid_time_period']),
           count(*), unnest([count(obs_value), count(time_period)])
    FROM cpi_food_bronze
    UNION ALL
    SELECT 'food_price_index', unnest(['valid_state', 'valid_cpi']),
           count(*), unnest([count(region), count(*) FILTER (obs_value > 0)])
    FROM cpi_food_bronze
    UNION ALL
    SELECT 'recalls_bronze', unnest(['valid_url', 'has_content']),
           count(*), unnest([count(source_url), count(nullif(description, ''))])
    FROM food_recalls
    UNION ALL
    SELECT 'food_recalls', 'valid_date', count(*), count(recall_date) FROM food_recalls
    UNION ALL
    SELECT 'grocery_pdfs_bronze', 'valid_content', count(*), count(*)
    FROM report_files
    WHERE regexp_full_match(path, '[^_./][^/]*\.pdf') AND octet_length(content) > 0
    UNION ALL
    SELECT 'grocery_documents', 'has_text', count(*), count(*) FILTER (length(page_text) > 10)
    FROM grocery_documents
)
SELECT dataset, expectation, total, total - passed AS failed FROM met
