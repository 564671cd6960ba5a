WITH leaders AS (
    SELECT
        trip_date,
        station,
        row_number() OVER (
            PARTITION BY trip_date ORDER BY count(*) DESC, regexp_replace(station, $utf16_order)
        ) AS rank
    FROM trip_ends
    WHERE trip_date IS NOT NULL
    GROUP BY trip_date, station
    QUALIFY rank <= 3
),
openings AS (
    SELECT station, trip_date
    FROM leaders
    EXCEPT
    SELECT station, trip_date + 1 FROM leaders
)
SELECT
    leaders.station,
    openings.trip_date AS first_date,
    max(leaders.trip_date) AS last_date,
    count(*) AS streak_days,
    min(rank) AS best_rank
FROM leaders
ASOF JOIN openings ON leaders.station = openings.station AND leaders.trip_date >= openings.trip_date
GROUP BY leaders.station, openings.trip_date
