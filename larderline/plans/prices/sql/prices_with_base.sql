-- Every clean price row with its quarter's number and the index a year earlier.
-- uses: cpi_clean
WITH numbered AS (SELECT *, quarter[1:4]::INT * 4 + quarter[7]::INT AS period FROM cpi_clean)
SELECT this.*, earlier.cpi_index AS base_index
FROM numbered this
LEFT JOIN numbered earlier
       ON earlier.region = this.region AND earlier.index_code = this.index_code
      AND earlier.period = this.period - 4
