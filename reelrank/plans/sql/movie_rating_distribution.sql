SELECT movie_id, len(votes) AS num_of_ratings,
    [len([v FOR v IN votes IF floor(v * 2) = half]) FOR half IN range(1, 11)] AS histogram,
    list_median(votes) AS median_rating,
    list_stddev_pop(votes) AS spread
FROM (SELECT movie_id, list(rating) AS votes FROM current_export GROUP BY movie_id)
