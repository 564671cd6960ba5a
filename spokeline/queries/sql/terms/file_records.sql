-- The cells of every record. The header is row 0.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no
    FROM trip_file_lines
    WHERE line_text <> ''
)
SELECT
    file_id,
    row_no,
    [
        if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(
            ',' || if(row_no = 0, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
            ',("(?:[^"]|"")*"|[^,]*)',
            1
        )
    ] AS cells
FROM numbered
