SELECT DISTINCT * EXCLUDE (file_name, line_no) FROM {{restaurant_export_lines}}
