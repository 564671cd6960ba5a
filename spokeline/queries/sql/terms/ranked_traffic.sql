SELECT
    day,
    station,
    count(*) AS count,
    row_number() OVER (
        PARTITION BY day ORDER BY count(*) DESC, regexp_replace(station, $utf16_order)
    ) AS rank
FROM trip_ends
GROUP BY day, station
