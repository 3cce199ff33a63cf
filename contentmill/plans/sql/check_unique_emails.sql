-- Accounts whose e-mail equals another's when case, accents and trailing spaces are ignored.
WITH u AS (
  SELECT row_number() OVER (ORDER BY ID) AS id, user_email AS email,
         lower(strip_accents(rtrim(user_email, ' '))) AS k
  FROM wp_users
), g AS (SELECT k, count(*)::BIGINT AS n FROM u WHERE email IS NOT NULL GROUP BY k HAVING count(*) > 1)
SELECT u.id AS row_key, u.email, g.n AS group_size FROM u JOIN g ON g.k = u.k
