-- Migrated accounts without their secret columns.
SELECT row_number() OVER (ORDER BY ID) AS id, ID AS wp_id, user_login AS name, user_email AS email,
       user_registered AS created_at, user_registered AS updated_at
FROM wp_users
