-- Rounding goes through decimal text, as Spark's does.
-- uses: food_price_index
SELECT * EXCLUDE (base),
       round(((cpi_index - base) / base * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS yoy_change_pct
FROM (
    SELECT *, nullif(lag(cpi_index, 4) OVER (
        PARTITION BY state, index_category ORDER BY quarter NULLS FIRST, cpi_index NULLS FIRST), 0) AS base
    FROM food_price_index
)
