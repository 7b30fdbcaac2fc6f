SELECT * FROM {{lifecycle_segments}}
