-- uses: station_elements
SELECT * EXCLUDE (field), field.key AS field_name, json_type(field.value) AS kind,
    field.value ->> '$' AS text
FROM (
    SELECT * EXCLUDE (station), unnest(map_entries(station::MAP(TEXT, JSON))) AS field
    FROM station_elements
    WHERE json_type(station) = 'OBJECT'
)
