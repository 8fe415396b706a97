-- The detail rows that have a ratio, with that ratio also in whole ten-thousandths.
SELECT *, excess_readmission_ratio AS ratio, (ratio * 10000)::HUGEINT AS units
FROM fact_readmission_detail
WHERE ratio IS NOT NULL
