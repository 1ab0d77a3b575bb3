SELECT file_name, line_no, user_id, movie_id, rating, rated_at FROM uploaded_ratings
