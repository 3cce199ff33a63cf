-- Rows of taxonomy 'post_tag' with their term's name and slug, keyed by wp_id.
WITH rows AS (
  SELECT tt.term_taxonomy_id AS wp_id, t.name, t.slug
  FROM wp_term_taxonomy tt LEFT JOIN wp_terms t ON t.term_id = tt.term_id
  WHERE tt.taxonomy = 'post_tag'
)
SELECT row_number() OVER (ORDER BY wp_id) AS id, wp_id, name, slug FROM rows
