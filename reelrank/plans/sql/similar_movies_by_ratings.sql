WITH pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS common_users,
        corr(a.rating, b.rating) AS similarity
    FROM current_export a JOIN current_export b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING common_users >= 10 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
)
SELECT movie_id,
    row_number() OVER (
        PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
    neighbour_id, common_users, similarity
FROM pairs
WHERE round(similarity, 9) > 0
QUALIFY place <= 10
