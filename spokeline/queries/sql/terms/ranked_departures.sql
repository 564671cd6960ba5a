SELECT
    day,
    fromStation AS station,
    count(*) AS count,
    row_number() OVER (
        PARTITION BY day ORDER BY count(*) DESC, regexp_replace(fromStation, $utf16_order)
    ) AS rank
FROM valid_trips
WHERE has_start
GROUP BY day, fromStation
