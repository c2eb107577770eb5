"""DuckDB reference queries for the final results of the post streaming jobs."""

from tabmill.plans.common_sql import text_bayes_model, text_bayes_predictions

WINDOW_COUNTS = """
SELECT date_trunc('minute', received_at) + to_minutes(age) AS batch_start,
    count(*) FILTER (age = 0) AS batch_lines, count(*) AS window_lines
FROM (SELECT received_at, unnest([0, 1, 2]) AS age FROM post_stream) GROUP BY ALL"""

HOURLY_COUNTS = """
SELECT date_trunc('hour', posted_at) AS hour_start, count(*) AS n_lines,
    count(DISTINCT post_id) AS n_posts,
    count(*) FILTER (received_at > posted_at + INTERVAL 10 MINUTE) AS n_late
FROM post_stream WHERE posted_at IS NOT NULL GROUP BY ALL"""

_MODEL = text_bayes_model(
    "SELECT example_id AS id, if(sentiment = 'positive', 1, 0) AS label, post_text AS text "
    "FROM movie_posts WHERE sentiment IN ('positive', 'negative')"
)

SCORED_POSTS = f"""
WITH {_MODEL}
SELECT post_id, received_at, if(prediction = 1, 'positive', 'negative') AS sentiment
FROM post_stream JOIN ({text_bayes_predictions("SELECT post_text AS text FROM post_stream")})
    ON post_text IS NOT DISTINCT FROM text"""

SENTIMENT_TREND = f"""
SELECT date_trunc('minute', received_at) - to_minutes(age) AS window_start, count(*) AS n_posts,
    count(*) FILTER (sentiment = 'positive') AS n_positive, n_positive / n_posts AS positive_share
FROM (SELECT *, unnest([0, 1, 2]) AS age FROM ({SCORED_POSTS})) GROUP BY window_start"""
