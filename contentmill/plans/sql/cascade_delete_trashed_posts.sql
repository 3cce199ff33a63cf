-- Trashed posts and every tag and category link pointing at them.
WITH posts AS (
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
    SELECT p.ID AS wp_id, coalesce(u.id, 1) AS user_id, p.post_title AS title, p.post_content AS content,
           p.post_excerpt AS excerpt,
           CASE p.post_status WHEN 'publish' THEN 'public' WHEN 'pending' THEN 'public'
                              WHEN 'auto-draft' THEN 'draft' ELSE p.post_status END AS status,
           p.post_name AS slug, coalesce(p.comment_status = 'open', false) AS allow_comments,
           CASE WHEN (CASE WHEN f.pt = '' THEN 0 ELSE TRY_CAST(f.pt AS DOUBLE) END) <> 0 THEN f.path
                ELSE replace(r.old_thumb, 'http://media.example.org/wp-content/uploads/', '') END AS thumbnail,
           p.post_date AS created_at, p.post_modified AS updated_at
    FROM wp_posts p
    JOIN ref_ids r ON r.post_id = p.ID
    LEFT JOIN files f ON f.post_id = r.ref_id
    LEFT JOIN users u ON u.wp_id = p.post_author
    WHERE p.post_type = 'post'
  )
  SELECT row_number() OVER (ORDER BY wp_id, thumbnail NULLS FIRST) AS id, * FROM rows
), tag_links AS (
  WITH posts AS (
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
      SELECT p.ID AS wp_id, coalesce(u.id, 1) AS user_id, p.post_title AS title, p.post_content AS content,
             p.post_excerpt AS excerpt,
             CASE p.post_status WHEN 'publish' THEN 'public' WHEN 'pending' THEN 'public'
                                WHEN 'auto-draft' THEN 'draft' ELSE p.post_status END AS status,
             p.post_name AS slug, coalesce(p.comment_status = 'open', false) AS allow_comments,
             CASE WHEN (CASE WHEN f.pt = '' THEN 0 ELSE TRY_CAST(f.pt AS DOUBLE) END) <> 0 THEN f.path
                  ELSE replace(r.old_thumb, 'http://media.example.org/wp-content/uploads/', '') END AS thumbnail,
             p.post_date AS created_at, p.post_modified AS updated_at
      FROM wp_posts p
      JOIN ref_ids r ON r.post_id = p.ID
      LEFT JOIN files f ON f.post_id = r.ref_id
      LEFT JOIN users u ON u.wp_id = p.post_author
      WHERE p.post_type = 'post'
    )
    SELECT row_number() OVER (ORDER BY wp_id, thumbnail NULLS FIRST) AS id, * FROM rows
  ), tags AS (
    WITH rows AS (
      SELECT tt.term_taxonomy_id AS wp_id, t.name, t.slug
      FROM wp_term_taxonomy tt LEFT JOIN wp_terms t ON t.term_id = tt.term_id
      WHERE tt.taxonomy = 'post_tag'
    )
    SELECT row_number() OVER (ORDER BY wp_id) AS id, wp_id, name, slug FROM rows
  ), links AS (
    SELECT p.id AS post_id, d.id AS tag_id
    FROM wp_term_relationships r
    JOIN posts p ON p.wp_id = r.object_id
    JOIN tags d ON d.wp_id = r.term_taxonomy_id
  )
  SELECT row_number() OVER (ORDER BY post_id, tag_id) AS id, post_id, tag_id FROM links
), cat_links AS (
  WITH posts AS (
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
      SELECT p.ID AS wp_id, coalesce(u.id, 1) AS user_id, p.post_title AS title, p.post_content AS content,
             p.post_excerpt AS excerpt,
             CASE p.post_status WHEN 'publish' THEN 'public' WHEN 'pending' THEN 'public'
                                WHEN 'auto-draft' THEN 'draft' ELSE p.post_status END AS status,
             p.post_name AS slug, coalesce(p.comment_status = 'open', false) AS allow_comments,
             CASE WHEN (CASE WHEN f.pt = '' THEN 0 ELSE TRY_CAST(f.pt AS DOUBLE) END) <> 0 THEN f.path
                  ELSE replace(r.old_thumb, 'http://media.example.org/wp-content/uploads/', '') END AS thumbnail,
             p.post_date AS created_at, p.post_modified AS updated_at
      FROM wp_posts p
      JOIN ref_ids r ON r.post_id = p.ID
      LEFT JOIN files f ON f.post_id = r.ref_id
      LEFT JOIN users u ON u.wp_id = p.post_author
      WHERE p.post_type = 'post'
    )
    SELECT row_number() OVER (ORDER BY wp_id, thumbnail NULLS FIRST) AS id, * FROM rows
  ), categories AS (
    WITH rows AS (
      SELECT tt.term_taxonomy_id AS wp_id, t.name, t.slug, tt.parent, tt.description
      FROM wp_term_taxonomy tt LEFT JOIN wp_terms t ON t.term_id = tt.term_id
      WHERE tt.taxonomy = 'category'
    )
    SELECT row_number() OVER (ORDER BY wp_id) AS id, wp_id, parent, name, slug, description FROM rows
  ), links AS (
    SELECT p.id AS post_id, d.id AS category_id
    FROM wp_term_relationships r
    JOIN posts p ON p.wp_id = r.object_id
    JOIN categories d ON d.wp_id = r.term_taxonomy_id
  )
  SELECT row_number() OVER (ORDER BY post_id, category_id) AS id, post_id, category_id FROM links
), doomed AS (SELECT id FROM posts WHERE status = 'trash')
SELECT 'posts' AS "table", id FROM doomed
UNION ALL SELECT 'tag_post', id FROM tag_links WHERE post_id IN (SELECT id FROM doomed)
UNION ALL SELECT 'category_post', id FROM cat_links WHERE post_id IN (SELECT id FROM doomed)
