-- uses: raw_cells
SELECT source_table, record_id, column_name, if(is_number, 'out_of_range', 'malformed') AS problem,
       raw_value
FROM raw_cells
WHERE cleaned IS NOT NULL AND converted IS NULL
