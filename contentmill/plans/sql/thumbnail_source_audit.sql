-- Where each migrated post's thumbnail came from.
WITH users AS (
  SELECT row_number() OVER (ORDER BY ID) AS id, ID AS wp_id FROM wp_users
), attrs AS (
  SELECT post_id,
         max(CASE WHEN meta_key = '_thumbnail_id' THEN meta_value END) AS thumb_id,
         max(CASE WHEN meta_key = 'thumbnail' THEN meta_value END) AS old_thumb
  FROM wp_postmeta WHERE meta_key IN ('_thumbnail_id', 'thumbnail') GROUP BY post_id
), refs AS (
  SELECT *, regexp_extract(thumb_id, '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS t
  FROM attrs
), ref_ids AS (
  SELECT *, CASE WHEN t = '' THEN 0::BIGINT
                 WHEN regexp_full_match(t, '[+-]?\d+') THEN TRY_CAST(t AS BIGINT)
                 WHEN TRY_CAST(t AS DOUBLE) = floor(TRY_CAST(t AS DOUBLE)) THEN CAST(TRY_CAST(t AS DOUBLE) AS BIGINT)
            END AS ref_id
  FROM refs
), files AS (
  SELECT post_id, meta_value AS path,
         regexp_extract(meta_value, '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)', 1) AS pt
  FROM wp_postmeta WHERE meta_key = '_wp_attached_file'
), rows AS (
  SELECT p.ID AS wp_id,
         CASE WHEN (CASE WHEN f.pt = '' THEN 0 ELSE TRY_CAST(f.pt AS DOUBLE) END) <> 0 THEN f.path
              ELSE replace(r.old_thumb, 'http://media.example.org/wp-content/uploads/', '') END AS thumbnail,
         CASE WHEN (CASE WHEN f.pt = '' THEN 0 ELSE TRY_CAST(f.pt AS DOUBLE) END) <> 0 THEN 'attachment'
              WHEN r.old_thumb IS NOT NULL THEN 'legacy_url' ELSE 'none' END AS source
  FROM wp_posts p
  JOIN ref_ids r ON r.post_id = p.ID
  LEFT JOIN files f ON f.post_id = r.ref_id
  WHERE p.post_type = 'post'
)
SELECT row_number() OVER (ORDER BY wp_id, thumbnail NULLS FIRST) AS id, wp_id, source FROM rows
