SELECT * FROM valid_trips WHERE started_at IS NOT NULL
