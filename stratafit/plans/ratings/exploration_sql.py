"""DuckDB reference queries for validating the rating history profiles."""

from stratafit.plans.ratings.preparation_sql import VALID_CTES

RATING_DISTINCT_COUNTS = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT [genres]) AS n_genres
FROM ratings LEFT JOIN movies USING (movie_id)"""

RATING_HISTOGRAM = f"""
WITH {VALID_CTES},
extent AS (
    SELECT min(rating) AS low, max(rating) AS high,
           (high - low) / ceil(log2(greatest(count(*), 1)) + 1) AS raw_width
    FROM valid),
grid AS (
    SELECT low, high, pow(10, -floor(log10(raw_width) + 1e-12)) AS scale,
           round(raw_width * scale, 9) AS m,
           CASE WHEN m <= 1.4 THEN 1 WHEN m <= 2.8 THEN 2 WHEN m <= 7 THEN 5 ELSE 10 END AS step
    FROM extent WHERE high > low),
bins AS (
    SELECT (row_number() OVER (ORDER BY i))::INTEGER AS bin_no,
           i * step / scale AS lower_edge, (i + 1) * step / scale AS upper_edge
    FROM (SELECT *, unnest(range(floor(round(low * scale / step, 9))::BIGINT,
                                 ceil(round(high * scale / step, 9))::BIGINT)) AS i FROM grid)
    UNION ALL
    SELECT 1, low, high FROM extent WHERE high = low)
SELECT bins.*, count(rating) AS n
FROM bins LEFT JOIN valid ON rating <= upper_edge AND (rating > lower_edge OR bin_no = 1)
GROUP BY ALL"""


def _activity_histogram_sql(kind: str) -> str:
    return f"""
        WITH {VALID_CTES},
        sizes AS (
            SELECT n, log10(n) AS x, min(x) OVER () AS low, (max(x) OVER () - low) / 24 AS width
            FROM (SELECT count(*) AS n FROM valid GROUP BY {kind}_id)),
        bins AS (
            SELECT unnest(range(if(width = 0, 1, 25)))::INTEGER AS bin_no, low, width
            FROM (SELECT DISTINCT low, width FROM sizes)),
        binned AS (SELECT n, if(width = 0, 0, ceil((x - low) / width - 0.5)) AS bin_no FROM sizes)
        SELECT bins.bin_no, pow(10, low + bins.bin_no * width) AS centre, count(n) AS n_{kind}s,
               coalesce(sum(n), 0)::BIGINT AS n_ratings
        FROM bins LEFT JOIN binned USING (bin_no)
        GROUP BY ALL"""


RATINGS_PER_MOVIE_HISTOGRAM = _activity_histogram_sql("movie")

RATINGS_PER_USER_HISTOGRAM = _activity_histogram_sql("user")

MOST_RATED_MOVIES = f"""
WITH {VALID_CTES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, movie_id))::INTEGER AS place, movie_id, title,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM valid LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
QUALIFY place <= 100"""

GENRE_FREQUENCIES = f"""
WITH {VALID_CTES},
combinations AS (
    SELECT coalesce(genres, '') AS genres, count(*) AS n_ratings,
           count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
    FROM valid JOIN movies USING (movie_id)
    GROUP BY 1)
SELECT *, n_ratings / sum(n_ratings) OVER () AS share,
       row_number() OVER (ORDER BY n_ratings DESC, genres) AS place
FROM combinations"""

RATING_CROWD_CONTEXT = f"""
WITH {VALID_CTES}
SELECT row_id, movie_id, count(*) OVER earlier AS n_before, avg(rating) OVER earlier AS mean_before,
       row_number() OVER (PARTITION BY movie_id ORDER BY rated_at, row_id) AS rater_order
FROM valid
WHERE rated_at IS NOT NULL
WINDOW earlier AS (PARTITION BY movie_id ORDER BY rated_at::HUGEINT
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
