SELECT id, place, movie_id, shown AS predicted_rating FROM list_entries
