SELECT movie_id,
    coalesce(earlier.num_of_ratings, 0) AS old_count,
    earlier.avg_rating AS old_avg,
    later.num_of_ratings AS new_count,
    later.avg_rating AS new_avg,
    old_count != new_count OR old_avg IS DISTINCT FROM new_avg AS changed
FROM both_averages later LEFT JOIN export_averages earlier USING (movie_id)
