SELECT file_id, [lower(regexp_replace(cell, $padding)) FOR cell IN cells] AS names
FROM file_records
WHERE row_no = 0
