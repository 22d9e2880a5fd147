-- Leaves out the comments. Reads the extracted pages, as the view grocery_documents.
-- uses: retail_trade_bronze, cpi_food_bronze, recalls_bronze
SELECT unnest(['retail_trade_bronze', 'retail_turnover', 'retail_summary']) AS dataset,
       unnest(['bronze', 'silver', 'gold']) AS layer, count(*) AS row_count
FROM retail_trade_bronze
UNION ALL
SELECT unnest(['cpi_food_bronze', 'food_price_index', 'food_inflation_yoy']),
       unnest(['bronze', 'silver', 'gold']), count(*)
FROM cpi_food_bronze
UNION ALL
SELECT unnest(['recalls_bronze', 'food_recalls']), unnest(['bronze', 'silver']), count(*)
FROM recalls_bronze
UNION ALL
SELECT 'grocery_pdfs_bronze', 'bronze', count(*)
FROM report_files
WHERE regexp_full_match(path, '[^_./][^/]*\.pdf') AND octet_length(content) > 0
UNION ALL
SELECT 'grocery_documents', 'silver', count(*) FROM grocery_documents
