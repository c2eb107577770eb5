"""DuckDB reference SQL for the rating queries."""

RATERS_PER_ITEM = """
SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
    count(DISTINCT user_id) AS n_raters
FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
GROUP BY item_id"""
