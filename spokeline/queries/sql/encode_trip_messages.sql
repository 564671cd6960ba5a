SELECT load_id, row_no, key, value FROM encoded_trips
