WITH counts AS (
    SELECT 'dim_hospital' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM dim_hospital)
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_count)
    UNION ALL
    SELECT 'fact_measure_summary', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fact_measure_summary)
          ON COLUMNS(* EXCLUDE (row_count)))
    UNION ALL
    SELECT 'fact_readmission_detail', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM fact_readmission_detail)
          ON COLUMNS(* EXCLUDE (row_count)))
)
SELECT table_name, column_name, ordinal_position AS position, row_count, filled_count
FROM counts JOIN information_schema.columns USING (table_name, column_name)
