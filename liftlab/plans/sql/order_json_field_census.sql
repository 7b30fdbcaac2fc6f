WITH lines AS {{json_object_lines}}, fields AS (
  SELECT file_name, line_no, unnest(json_keys(line)) AS field_name,
         unnest(json_type(line, '$.*')) AS kind, unnest(range(len(json_keys(line)))) AS place
  FROM lines
), counts AS (
  SELECT field_name,
         CASE WHEN kind = 'VARCHAR' THEN 'string'
              WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
              ELSE lower(kind) END AS json_type,
         count(*) AS line_count, count(DISTINCT file_name) AS file_count
  FROM (
    SELECT file_name, line_no, field_name, arg_max(kind, place) AS kind FROM fields GROUP BY ALL
  )
  GROUP BY ALL
)
SELECT *, line_count / (SELECT count(*) FROM lines) AS share,
       count(*) FILTER (json_type != 'null') OVER (PARTITION BY field_name) > 1 AS mixed_types
FROM counts
