-- uses: typed_elements
SELECT * FROM typed_elements
WHERE station_id IS NOT NULL AND last_reported IS NOT NULL
    AND num_bikes_available >= 0 AND num_docks_available >= 0
