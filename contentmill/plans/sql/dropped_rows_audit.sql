-- Posts without thumbnail metadata and venues without a venue payload.
SELECT 'wp_posts' AS source_table, p.ID AS legacy_id, 'no thumbnail metadata' AS reason
FROM wp_posts p
WHERE p.post_type = 'post'
  AND NOT EXISTS (SELECT 1 FROM wp_postmeta m WHERE m.post_id = p.ID AND m.meta_key IN ('_thumbnail_id', 'thumbnail'))
UNION ALL
SELECT 'wp_term_taxonomy', tt.term_taxonomy_id, 'no venue payload'
FROM wp_term_taxonomy tt
WHERE tt.taxonomy = 'place_afisha'
  AND NOT EXISTS (SELECT 1 FROM wp_place_afishameta v WHERE v.place_afisha_id = tt.term_id)
