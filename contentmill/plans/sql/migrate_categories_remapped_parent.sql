-- Categories whose parent is the new key of the category holding that legacy term.
WITH cats AS (
  SELECT row_number() OVER (ORDER BY tt.term_taxonomy_id) AS id, tt.term_taxonomy_id AS wp_id,
         tt.term_id, tt.parent, t.name, t.slug, tt.description
  FROM wp_term_taxonomy tt LEFT JOIN wp_terms t ON t.term_id = tt.term_id
  WHERE tt.taxonomy = 'category'
), by_term AS (SELECT term_id, min(id) AS pid FROM cats GROUP BY term_id)
SELECT c.id, c.wp_id, CASE WHEN c.parent = 0 THEN NULL ELSE b.pid END AS parent, c.name, c.slug, c.description
FROM cats c LEFT JOIN by_term b ON b.term_id = c.parent
