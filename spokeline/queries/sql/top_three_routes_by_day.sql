SELECT
    day,
    row_number() OVER (
        PARTITION BY day
        ORDER BY
            count(*) DESC,
            regexp_replace(fromStation, $utf16_order),
            regexp_replace(toStation, $utf16_order)
    ) AS rank,
    fromStation,
    toStation,
    count(*) AS tripCount
FROM valid_trips
WHERE has_route
GROUP BY day, fromStation, toStation
QUALIFY rank <= 3
