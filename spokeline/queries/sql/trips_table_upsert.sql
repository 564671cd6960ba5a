SELECT trip_id, load_id, row_no, day, durationSec, fromStation, toStation FROM last_trip_versions
