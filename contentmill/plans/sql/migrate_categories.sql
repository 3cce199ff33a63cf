-- Rows of taxonomy 'category' with their term's name and slug, keyed by wp_id.
WITH rows AS (
  SELECT tt.term_taxonomy_id AS wp_id, t.name, t.slug, tt.parent, tt.description
  FROM wp_term_taxonomy tt LEFT JOIN wp_terms t ON t.term_id = tt.term_id
  WHERE tt.taxonomy = 'category'
)
SELECT row_number() OVER (ORDER BY wp_id) AS id, wp_id, parent, name, slug, description FROM rows
