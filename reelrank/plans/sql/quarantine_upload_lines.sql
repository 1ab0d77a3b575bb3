SELECT file_name, line_no, raw_line, reason FROM upload_records WHERE reason IS NOT NULL
