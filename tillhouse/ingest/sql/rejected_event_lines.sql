SELECT file_name, file_date, if(file_date IS NULL, 'undated_file', 'unreadable_line') AS problem, line
FROM read_event_lines WHERE file_date IS NULL OR (e IS NULL AND NOT is_blank)
