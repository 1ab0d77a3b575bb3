"""DDL schemas for the input and stored tables."""

RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
RATING_FEED = f"{RATINGS}, received_at timestamp"
CATALOGUE = "id string, title string, genres string, released int, poster_link string"
STORED_MOVIES = f"{CATALOGUE}, avg_rating double, num_of_ratings int"
TITLE_PAGES = "url string, html string, fetched_at timestamp"
UPLOAD_LINES = "file_name string, line_no bigint, raw_line string"
REFRESH_REQUESTS = "request_id bigint, user_ref string, requested_at timestamp"

INPUT_SCHEMAS = {
    "ratings": RATINGS,
    "rating_feed": RATING_FEED,
    "movies": "id string, title string, genres string",
    "links": "id string, imdbid string, tmdbid string",
    "title_pages": TITLE_PAGES,
    "upload_lines": UPLOAD_LINES,
    "refresh_requests": REFRESH_REQUESTS,
    "stored_movies": STORED_MOVIES,
    "stored_predictions": "id string, movie_ids array<bigint>, predicted_ratings array<float>",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "model_params": "factor_rank int, max_iter int, reg_param double",
}

KEYED_RATINGS = f"id string, {RATINGS}"
PREDICTION_LISTS = "id string, movie_ids array<bigint>, predicted_ratings array<double>"
PREDICTIONS = f"{PREDICTION_LISTS}, run_id string"
RECOMMENDATIONS = (
    "user_id bigint, place int, movie_id bigint, title string, predicted_rating double"
)
RATING_TOTALS = "movie_id bigint, rating_count bigint, rating_sum decimal(30,15)"
REFIT_PROGRESS = "trial int, id bigint, features array<double>"
ESTIMATED_VECTORS = "movie_id bigint, genres_used int, features array<double>"
MODEL_COMPARISONS = (
    "new_pairs bigint, saved_covered bigint, candidate_covered bigint, compared bigint,"
    " saved_rmse double, candidate_rmse double, promoted boolean, run_id string"
)
QUARANTINE = f"{UPLOAD_LINES}, reason string"
UPLOADED_RATINGS = f"file_name string, line_no bigint, {RATINGS}"
UPLOAD_LEDGER = "file_name string, accepted bigint, rejected bigint, rating_sum double"
FEED_LEDGER = "received_on date, valid_rows bigint, invalid_rows bigint"
DAILY_ERRORS = (
    "received_on date, scored bigint, cold bigint, squared double, absolute double"
)
POSTERS = "id string, poster_link string, fetched_at timestamp"
SERVED_USERS = "id string, requests bigint, last_requested_at timestamp"
BURSTS = "user_ref string, first_at timestamp, last_at timestamp, requests bigint"
REQUEST_ACTIVITY = "request_id bigint, user_ref string, movies_rated bigint, last_received_at timestamp"
HOURLY_VOTES = "movie_id bigint, hour_start timestamp, votes bigint, rating_sum double"
VOTES = "user_ref string, movie_id bigint, received_at timestamp"
