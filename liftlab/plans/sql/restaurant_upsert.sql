WITH stored AS (SELECT DISTINCT * FROM restaurant), winners AS (
  SELECT * EXCLUDE (file_name, line_no) FROM {{restaurant_export_lines}} WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'unchanged' AS change FROM stored ANTI JOIN winners USING (id)
UNION ALL
SELECT winners.*,
       CASE WHEN count(stored.id) = 0 THEN 'inserted'
            WHEN bool_or(stored IS DISTINCT FROM winners) THEN 'updated' ELSE 'unchanged' END
FROM winners LEFT JOIN stored ON stored.id = winners.id GROUP BY ALL
