-- uses: raw_cells
SELECT source_table, record_id, column_name, length(cleaned)::INT AS actual_length, max_length
FROM raw_cells
WHERE length(cleaned) > max_length
