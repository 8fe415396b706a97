-- uses: paged_records
-- A row per saved record and key.
SELECT pull_id, entry.key AS field, coalesce(json_type(entry.value), 'NULL') AS kind,
       entry.value ->> '$' AS cell
FROM (
    SELECT pull_id, unnest(map_entries(record::JSON::MAP(VARCHAR, JSON))) AS entry
    FROM paged_records
)
