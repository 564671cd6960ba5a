-- The start and the end of every valid trip that names both.
SELECT *, unnest([fromStation, toStation]) AS station FROM valid_trips WHERE has_route
