SELECT * EXCLUDE (misfits, file_name, line_no, raw_line, field_count)
FROM parsed_lines
