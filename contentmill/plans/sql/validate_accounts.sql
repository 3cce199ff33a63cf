-- Sign-up requests checked against the form rules and the existing accounts.
WITH req AS (SELECT DISTINCT * FROM account_requests),
taken AS (SELECT DISTINCT lower(strip_accents(rtrim(user_email, ' '))) AS k FROM wp_users WHERE user_email IS NOT NULL),
flags AS (
  SELECT r.*,
         (r.name IS NULL OR trim(r.name, ' ') = '') AS name_blank,
         (r.email IS NULL OR trim(r.email, ' ') = '') AS email_blank,
         (r.password IS NULL OR trim(r.password, ' ') = '') AS password_blank,
         lower(strip_accents(rtrim(r.email, ' '))) IN (SELECT k FROM taken) AS used
  FROM req r
), fails AS (
  SELECT request_id, 'name' AS field, 'required' AS rule FROM flags WHERE name_blank
  UNION ALL SELECT request_id, 'name', 'max' FROM flags WHERE NOT name_blank AND length(name) > 255
  UNION ALL SELECT request_id, 'email', 'required' FROM flags WHERE email_blank
  UNION ALL SELECT request_id, 'email', 'email' FROM flags
    WHERE NOT email_blank AND NOT regexp_matches(email, '^[^\s@]{1,64}@[^\s@.]+(\.[^\s@.]+)+$')
  UNION ALL SELECT request_id, 'email', 'max' FROM flags WHERE NOT email_blank AND length(email) > 255
  UNION ALL SELECT request_id, 'email', 'unique' FROM flags WHERE NOT email_blank AND coalesce(used, false)
  UNION ALL SELECT request_id, 'password', 'required' FROM flags WHERE password_blank
  UNION ALL SELECT request_id, 'password', 'min' FROM flags WHERE NOT password_blank AND length(password) < 6
  UNION ALL SELECT request_id, 'password', 'confirmed' FROM flags
    WHERE NOT password_blank AND NOT coalesce(password = password_confirmation, false)
)
SELECT DISTINCT request_id, field, rule FROM fails
