"""Explicit schemas. Readers never infer a schema, so bad input cannot change a column's type."""

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES = "movie_id bigint, title string, genres string"
RATING_FEED = f"{RATINGS}, arrived_at timestamp"
MOVIE_CHANGES = f"change_id bigint, {MOVIES}, is_deleted boolean, changed_at timestamp"
CSV_LINES = "file_name string, line_no bigint, raw_line string"
SILVER = f"{RATINGS}, rating_date date, rating_year int"
MOVIE_TOTALS = "movie_id bigint, n_votes bigint, rating_sum double"

# The unique key of a cleaned rating, and the full column list of a raw rating.
RATING_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = [*RATING_KEY, "rating", "ts"]
MOVIE_COLUMNS = ["movie_id", "title", "genres"]
