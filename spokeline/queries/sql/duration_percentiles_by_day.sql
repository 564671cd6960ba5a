SELECT
    day,
    len(durations) AS tripCount,
    durations[(tripCount * 50 + 99) // 100] AS p50_sec,
    durations[(tripCount * 90 + 99) // 100] AS p90_sec,
    durations[(tripCount * 99 + 99) // 100] AS p99_sec,
    durations[-1] AS max_sec
FROM (SELECT day, list_sort(list(durationSec)) AS durations FROM valid_trips GROUP BY day)
