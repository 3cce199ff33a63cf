-- Each content row's thumbnail reference followed to its attachment's greatest file path.
WITH refs AS (
  SELECT m.post_id, max(m.meta_value) AS thumbnail_id
  FROM wp_postmeta m WHERE m.meta_key = '_thumbnail_id' AND m.post_id IN (SELECT ID FROM wp_posts)
  GROUP BY m.post_id
), ids AS (
  SELECT *, regexp_extract(thumbnail_id, '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS t FROM refs
), keyed AS (
  SELECT post_id, thumbnail_id,
         CASE WHEN t = '' THEN NULL
              WHEN regexp_full_match(t, '[+-]?\d+') THEN TRY_CAST(t AS BIGINT)
              WHEN TRY_CAST(t AS DOUBLE) = floor(TRY_CAST(t AS DOUBLE)) THEN CAST(TRY_CAST(t AS DOUBLE) AS BIGINT)
         END AS attachment_id
  FROM ids
), files AS (
  SELECT post_id, max(meta_value) AS path FROM wp_postmeta WHERE meta_key = '_wp_attached_file' GROUP BY post_id
)
SELECT k.post_id, k.thumbnail_id, k.attachment_id, f.path,
       EXISTS (SELECT 1 FROM wp_posts a WHERE a.ID = k.attachment_id AND a.post_type = 'attachment') AS attachment_exists
FROM keyed k LEFT JOIN files f ON f.post_id = k.attachment_id
