SELECT
    load_id,
    count(*) AS row_count,
    count(*) FILTER (is_valid) AS valid_trips,
    count(*) FILTER (is_valid AND has_start) AS with_start,
    count(*) FILTER (is_valid AND has_route) AS with_both
FROM checked_trips
GROUP BY load_id
