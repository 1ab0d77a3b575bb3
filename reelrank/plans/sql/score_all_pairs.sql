SELECT user_id, movie_id, shown AS predicted_rating FROM scores
