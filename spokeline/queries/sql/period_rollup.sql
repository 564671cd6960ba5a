WITH trips AS (
    SELECT
        *,
        unnest(['day', 'month', 'year', 'all']) AS level,
        unnest([day, left(day, 7), left(day, 4), 'all']) AS period
    FROM timed_trips
)
SELECT *
FROM (
    SELECT level, period, count(*) AS tripCount, avg(durationSec) AS avgTripDurationSec
    FROM trips
    GROUP BY level, period
)
LEFT JOIN (
    SELECT level, period, fromStation AS topStartStation, count(*) AS topStartTripCount
    FROM trips
    WHERE has_start
    GROUP BY level, period, fromStation
    QUALIFY row_number() OVER (
        PARTITION BY level, period ORDER BY count(*) DESC, regexp_replace(fromStation, $utf16_order)
    ) = 1
) USING (level, period)
