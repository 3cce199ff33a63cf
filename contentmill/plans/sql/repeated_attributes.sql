-- Migration attributes stored at least twice for one content id, with the value kept.
SELECT post_id, meta_key, count(*)::BIGINT AS rows, count(DISTINCT meta_value)::BIGINT AS distinct_values,
       max(meta_value) AS kept
FROM wp_postmeta
WHERE meta_key IN ('_thumbnail_id', 'thumbnail', '_wp_attached_file', 'from_date', 'to_date', 'afisha-option')
GROUP BY post_id, meta_key
HAVING count(*) >= 2
