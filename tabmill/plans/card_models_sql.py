"""DuckDB reference SQL for the naive Bayes credit default model."""

from tabmill.plans.cards_sql import (
    PARSED_ACCOUNTS,
    FEATURE_VECTORS,
    FEATURES,
    with_feature_list,
)

BAYES_PARAMETERS = f"""
SELECT label, feature, n,
    ln((n + 1) / sum(n + 1) OVER (PARTITION BY feature)) AS log_prior,
    ln((s + 1) / (sum(s) OVER (PARTITION BY label) + 23)) AS log_weight
FROM (SELECT label, feature, count(*) AS n, sum(x) AS s
      FROM (SELECT label, unnest({FEATURES}) AS feature, unnest(abs_features) AS x
            FROM ({FEATURE_VECTORS}))
      GROUP BY label, feature)"""

SCORED_DELIVERY = f"""
WITH cells AS (
    SELECT line_id, custid, defaulted, unnest({FEATURES}) AS feature, unnest(features) AS x
    FROM ({with_feature_list(PARSED_ACCOUNTS)})),
scores AS (
    SELECT line_id, custid, defaulted, label, max(log_prior) + sum(abs(x) * log_weight) AS score
    FROM cells JOIN ({BAYES_PARAMETERS}) USING (feature) GROUP BY ALL)
SELECT line_id, custid, defaulted, first(label ORDER BY score DESC, label) AS prediction
FROM scores GROUP BY ALL"""

DELIVERY_CONFUSION = f"""
SELECT *, sum(if(label = prediction, n, 0)) OVER () / sum(n) OVER () AS accuracy
FROM (SELECT defaulted::INT AS label, prediction, count(*) AS n
      FROM ({SCORED_DELIVERY}) WHERE defaulted IN (0, 1) GROUP BY ALL)"""
