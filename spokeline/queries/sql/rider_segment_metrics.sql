SELECT
    day,
    if(regexp_matches(usertype, $not_blank), usertype, '') AS usertype,
    if(regexp_matches(gender, $not_blank), gender, '') AS gender,
    if(regexp_full_match(birthyear, '[0-9]{4}'), left(birthyear, 3) || '0', '') AS birth_decade,
    count(*) AS tripCount,
    avg(durationSec) AS avgTripDurationSec,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS day_share
FROM valid_trips
GROUP BY 1, 2, 3, 4
