WITH routes AS (
    SELECT fromStation, toStation, count(*) AS tripCount, avg(durationSec) AS avgTripDurationSec
    FROM valid_trips
    WHERE has_route
    GROUP BY fromStation, toStation
)
SELECT
    routes.*,
    routes.tripCount / sum(routes.tripCount) OVER (PARTITION BY routes.fromStation) AS origin_share,
    coalesce(back.tripCount, 0) AS reverse_trips
FROM routes
LEFT JOIN routes AS back
    ON back.fromStation = routes.toStation AND back.toStation = routes.fromStation
