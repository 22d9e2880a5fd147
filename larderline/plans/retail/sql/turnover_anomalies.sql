-- uses: turnover_with_base
WITH ratios AS (
    SELECT region, industry, month, turnover, turnover / base AS ratio
    FROM turnover_with_base
    WHERE base > 0
), middles AS (
    SELECT region, industry, median(ratio) AS middle FROM ratios GROUP BY ALL HAVING count(*) >= 24
), spreads AS (
    SELECT region, industry, middle, median(abs(ratio - middle)) AS spread
    FROM ratios JOIN middles USING (region, industry)
    GROUP BY ALL
)
SELECT ratios.*, 0.6745 * (ratio - middle) / spread AS score
FROM ratios JOIN spreads USING (region, industry)
WHERE spread > 0 AND abs(score) > 3.5
