-- uses: desktop_users
SELECT * EXCLUDE (day, visited, age, id_bucket, visited_age),
    age AS days_since_seen, visited_age AS days_since_visited_5_uri
FROM desktop_users
