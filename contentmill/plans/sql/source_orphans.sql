-- Source references to rows that do not exist.
SELECT 'wp_term_relationships.object_id' AS source, r.object_id AS row_ref, r.term_taxonomy_id AS other_ref,
       r.object_id AS missing
FROM wp_term_relationships r WHERE r.object_id NOT IN (SELECT ID FROM wp_posts)
UNION ALL
SELECT 'wp_term_relationships.term_taxonomy_id', r.object_id, r.term_taxonomy_id, r.term_taxonomy_id
FROM wp_term_relationships r WHERE r.term_taxonomy_id NOT IN (SELECT term_taxonomy_id FROM wp_term_taxonomy)
UNION ALL
SELECT 'wp_postmeta.post_id', m.meta_id, NULL, m.post_id
FROM wp_postmeta m WHERE m.post_id NOT IN (SELECT ID FROM wp_posts)
UNION ALL
SELECT 'wp_term_taxonomy.term_id', tt.term_taxonomy_id, NULL, tt.term_id
FROM wp_term_taxonomy tt WHERE tt.term_id NOT IN (SELECT term_id FROM wp_terms)
UNION ALL
SELECT 'wp_term_taxonomy.parent', tt.term_taxonomy_id, NULL, tt.parent
FROM wp_term_taxonomy tt WHERE tt.parent <> 0 AND tt.parent NOT IN (SELECT term_id FROM wp_terms)
UNION ALL
SELECT 'wp_posts.post_author', p.ID, NULL, p.post_author
FROM wp_posts p WHERE p.post_author <> 0 AND p.post_author NOT IN (SELECT ID FROM wp_users)
