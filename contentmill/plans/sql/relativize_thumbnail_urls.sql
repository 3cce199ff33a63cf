-- Legacy thumbnail URLs with every case-sensitive occurrence of the uploads base removed.
SELECT meta_id, post_id, meta_value,
       replace(meta_value, 'http://media.example.org/wp-content/uploads/', '') AS relative
FROM wp_postmeta WHERE meta_key = 'thumbnail'
