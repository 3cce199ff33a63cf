-- Thumbnail references read as loose numbers, and the whole-number id each can match.
WITH t AS (
  SELECT meta_id, post_id, meta_value,
         regexp_extract(meta_value, '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS t
  FROM wp_postmeta WHERE meta_key = '_thumbnail_id'
)
SELECT meta_id, post_id, meta_value,
       CASE WHEN t = '' THEN 0.0 ELSE TRY_CAST(t AS DOUBLE) END AS number,
       CASE WHEN t = '' THEN 0::BIGINT
            WHEN regexp_full_match(t, '[+-]?\d+') THEN TRY_CAST(t AS BIGINT)
            WHEN TRY_CAST(t AS DOUBLE) = floor(TRY_CAST(t AS DOUBLE)) THEN CAST(TRY_CAST(t AS DOUBLE) AS BIGINT)
       END AS attachment_id
FROM t
