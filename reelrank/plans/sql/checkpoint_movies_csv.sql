SELECT id, title, genres, released, poster_link FROM stored_movies
