-- One row per content id with the greatest value of each migration attribute.
SELECT post_id,
       max(CASE WHEN meta_key = '_thumbnail_id' THEN meta_value END) AS thumbnail_id,
       max(CASE WHEN meta_key = 'thumbnail' THEN meta_value END) AS old_thumb,
       max(CASE WHEN meta_key = 'from_date' THEN meta_value END) AS from_date,
       max(CASE WHEN meta_key = 'to_date' THEN meta_value END) AS to_date,
       max(CASE WHEN meta_key = 'afisha-option' THEN meta_value END) AS afisha_option
FROM wp_postmeta
WHERE meta_key IN ('_thumbnail_id', 'thumbnail', 'from_date', 'to_date', 'afisha-option')
GROUP BY post_id
