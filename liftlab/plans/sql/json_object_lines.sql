SELECT * FROM (
  SELECT file_name, line_no, if(json_valid(raw_line), raw_line, NULL) AS line FROM order_drop_lines
) WHERE json_type(line) = 'OBJECT'
