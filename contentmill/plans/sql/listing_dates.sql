-- Listing start and end attributes as UTC calendar dates of their epoch seconds.
WITH t AS (
  SELECT meta_id, post_id, meta_key, meta_value,
         CASE WHEN n = '' THEN 0.0 ELSE TRY_CAST(n AS DOUBLE) END AS secs
  FROM (SELECT *, regexp_extract(meta_value, '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS n
        FROM wp_postmeta WHERE meta_key IN ('from_date', 'to_date'))
)
SELECT meta_id, post_id, meta_key, meta_value,
       CASE WHEN secs >= 0 THEN CAST(make_timestamp(CAST(floor(secs * 1000000) AS BIGINT)) AS DATE) END AS day
FROM t
