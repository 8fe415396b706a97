WITH fields AS (
    SELECT line_no,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               AS texts
    FROM modeling_csv
    WHERE regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){11}')
), cells AS (
    SELECT line_no, [if(cell IN ('', 'NA', 'N/A', 'NaN'), NULL, cell) FOR cell IN texts] AS c,
           [if(regexp_full_match(cell, '-?\d+(\.0+)?'),
               try_cast(split_part(cell, '.', 1) AS BIGINT), NULL) FOR cell IN texts] AS n
    FROM fields
)
-- A header drops out with the lines whose values are unreadable.
SELECT line_no, c[1] AS facility_id, c[2] AS facility_name, c[3] AS state,
       c[4] AS hospital_ownership, c[5] AS hospital_type,
       lower(c[6]) = 'true' AS emergency_services,
       try_cast(n[7] AS SMALLINT) AS hospital_overall_rating, n[8] AS total_discharges,
       n[9] AS conditions_reported, n[10] AS conditions_over_expected, c[11] AS risk_tier
FROM cells
WHERE coalesce(lower(c[6]) IN ('true', 'false'), true)
  AND (c[7] IS NULL OR hospital_overall_rating IS NOT NULL)
  AND list_count(c[8:10]) = list_count(n[8:10])
