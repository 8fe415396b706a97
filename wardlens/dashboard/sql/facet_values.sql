-- uses: opening_rows
SELECT facet, value, row_number() OVER (PARTITION BY facet ORDER BY value) AS position
FROM (
    SELECT 'state' AS facet, state AS value FROM modeling_dataset
    UNION SELECT 'hospital_ownership', hospital_ownership FROM modeling_dataset
    UNION SELECT 'facility_name', facility_name FROM opening_rows
)
WHERE value IS NOT NULL
