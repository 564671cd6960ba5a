WITH files AS (
    SELECT file_id, greatest(count(*) FILTER (line_text <> '') - 1, 0) AS data_rows
    FROM trip_file_lines
    GROUP BY file_id
)
SELECT
    file_id,
    CASE WHEN names IS NULL THEN 'empty' WHEN len(names) < 12 THEN 'too_few_columns' ELSE 'ok' END
        AS status,
    coalesce(len(names), 0) AS header_columns,
    array_to_string(
        [
            field
            FOR field IN [
                'trip_id', 'start_time', 'end_time', 'bikeid', 'tripduration', 'from_station_id',
                'from_station_name', 'to_station_id', 'to_station_name', 'usertype', 'gender',
                'birthyear'
            ]
            IF list_contains(names, field) IS NOT TRUE
        ],
        ','
    ) AS missing_fields,
    data_rows,
    if(status = 'ok', data_rows, 0) AS rows_to_send
FROM files
LEFT JOIN file_headers USING (file_id)
