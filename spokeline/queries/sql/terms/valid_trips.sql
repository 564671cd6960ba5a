SELECT * FROM checked_trips WHERE is_valid
