-- trips: topic_trips
WITH steps AS (
    SELECT
        partition_no,
        log_offset,
        day,
        fromStation,
        row_number() OVER (PARTITION BY day ORDER BY appended_at, partition_no, log_offset) AS step
    FROM valid_trips
    WHERE has_start
),
leaders AS (
    SELECT now.partition_no, now.log_offset, now.day, now.step, seen.fromStation, count(*) AS trips
    FROM steps AS now
    JOIN steps AS seen ON seen.day = now.day AND seen.step <= now.step
    GROUP BY now.partition_no, now.log_offset, now.day, now.step, seen.fromStation
    QUALIFY row_number() OVER (
        PARTITION BY now.day, now.step
        ORDER BY trips DESC, regexp_replace(seen.fromStation, $utf16_order)
    ) = 1
)
SELECT
    partition_no,
    log_offset,
    day,
    fromStation AS topStartStation,
    trips AS tripCount,
    lag(fromStation) OVER (PARTITION BY day ORDER BY step) AS previous_station
FROM leaders
QUALIFY previous_station IS DISTINCT FROM topStartStation
