"""Definitions of the ten medallion tables, with descriptions and 15 data quality expectations."""

from larderline.storage.warehouse import Table

RETAIL_TRADE_BRONZE = Table(
    "retail_trade_bronze",
    "Records of the monthly retail trade feed as delivered, one row per CSV record",
    {
        "valid_obs_value": "obs_value IS NOT NULL",
        "valid_time_period": "time_period IS NOT NULL",
        "valid_region": "region IS NOT NULL",
    },
)
CPI_FOOD_BRONZE = Table(
    "cpi_food_bronze",
    "Records of the quarterly price index feed as delivered, one row per CSV record",
    {
        "valid_obs_value": "obs_value IS NOT NULL",
        "valid_time_period": "time_period IS NOT NULL",
    },
)
RECALLS_BRONZE = Table(
    "recalls_bronze",
    "Food recall notices as landed, each with the JSON file that it came from",
    {"valid_url": "url IS NOT NULL", "has_content": "length(full_text) > 0"},
)
GROCERY_PDFS_BRONZE = Table(
    "grocery_pdfs_bronze",
    "Grocery industry reports as landed, one row per PDF file",
    {"valid_content": "length > 0"},
)

RETAIL_TURNOVER = Table(
    "retail_turnover",
    "Retail turnover in millions per month, with readable state and industry names",
    {
        "valid_state": "state IS NOT NULL",
        "valid_industry": "industry IS NOT NULL",
        "valid_turnover": "turnover_millions >= 0",
    },
)
FOOD_PRICE_INDEX = Table(
    "food_price_index",
    "Consumer price index per quarter, with readable state and category names",
    {"valid_state": "state IS NOT NULL", "valid_cpi": "cpi_index > 0"},
)
FOOD_RECALLS = Table(
    "food_recalls",
    "Food recalls with their date, company, product and the states that they affect",
    {"valid_date": "recall_date IS NOT NULL"},
)
GROCERY_DOCUMENTS = Table(
    "grocery_documents",
    "The text of every non-empty report page, for search and question answering",
    {"has_text": "length(page_text) > 10"},
)

RETAIL_SUMMARY = Table(
    "retail_summary",
    "Monthly turnover of each state and industry with 3- and 12-month averages and yearly growth",
)
FOOD_INFLATION_YOY = Table(
    "food_inflation_yoy",
    "Quarterly price index of each state and category with its change over the year, in percent",
)
