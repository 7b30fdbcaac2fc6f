-- The UTC time that the column time_text holds, or null.
CASE WHEN regexp_full_match(
    time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
  AND time_text NOT LIKE '0000%'
THEN try_cast(regexp_extract(time_text, '^.{10}([T ][0-9:.]+)?') AS TIMESTAMP)
  - to_minutes(if(contains(time_text[11:], '-'), -1, 1) * (
      60 * ('0' || regexp_extract(time_text[11:], '[+-](\d\d)', 1))::BIGINT
      + ('0' || regexp_extract(time_text[11:], '[+-]\d\d:?(\d\d)', 1))::BIGINT))
END
