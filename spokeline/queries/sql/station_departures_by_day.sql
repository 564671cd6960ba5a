SELECT day, station, count AS tripCount FROM ranked_departures
