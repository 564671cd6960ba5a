SELECT
    file_id,
    row_no,
    coalesce(cells[list_position(names, 'trip_id')], '') AS trip_id,
    coalesce(cells[list_position(names, 'start_time')], '') AS start_time,
    coalesce(cells[list_position(names, 'end_time')], '') AS end_time,
    coalesce(cells[list_position(names, 'bikeid')], '') AS bikeid,
    coalesce(cells[list_position(names, 'tripduration')], '') AS tripduration,
    coalesce(cells[list_position(names, 'from_station_id')], '') AS from_station_id,
    coalesce(cells[list_position(names, 'from_station_name')], '') AS from_station_name,
    coalesce(cells[list_position(names, 'to_station_id')], '') AS to_station_id,
    coalesce(cells[list_position(names, 'to_station_name')], '') AS to_station_name,
    coalesce(cells[list_position(names, 'usertype')], '') AS usertype,
    coalesce(cells[list_position(names, 'gender')], '') AS gender,
    coalesce(cells[list_position(names, 'birthyear')], '') AS birthyear
FROM file_records
JOIN file_headers USING (file_id)
WHERE row_no > 0 AND len(names) >= 12
