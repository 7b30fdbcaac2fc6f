SELECT file_name, line_no, f[1] AS id, f[2] AS price_range, f[3] AS restaurant_name, f[4] AS city,
       f[5] AS cuisine, f[6] AS enabled
FROM (
  SELECT *, [
    nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
  FROM restaurant_drop_lines WHERE line_no > 1 AND regexp_matches(raw_line, '\S')
)
