SELECT
    trip_date,
    station,
    count(*) FILTER (leaves) AS departures,
    count(*) FILTER (NOT leaves) AS arrivals,
    arrivals - departures AS net_flow,
    (sum(net_flow) OVER (PARTITION BY station ORDER BY trip_date))::BIGINT AS running_net_flow
FROM (
    SELECT trip_date, unnest([fromStation, toStation]) AS station, unnest([true, false]) AS leaves
    FROM timed_trips
    WHERE has_route
)
GROUP BY trip_date, station
