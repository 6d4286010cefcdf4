SELECT * EXCLUDE (names) FROM file_rows
