-- uses: raw_cells
SELECT source_table, record_id, column_name,
       CASE WHEN raw_value IS NULL THEN 'null'
            WHEN regexp_full_match(raw_value, ' *') THEN 'blank' ELSE 'word' END AS missing_as
FROM raw_cells
WHERE required AND cleaned IS NULL
