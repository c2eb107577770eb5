"""DuckDB reference SQL for the SMS queries."""

from tabmill.plans.common_sql import text_bayes_model, tokens

TOKENS = f"""
SELECT message_id, {tokens("message")} AS tokens, len(tokens)::INT AS n_tokens FROM sms_messages"""

_OCCURRENCES = f"SELECT message_id, unnest(tokens) AS token FROM ({TOKENS})"

VOCABULARY = f"""
SELECT token, count(*) AS n_occurrences, count(DISTINCT message_id) AS df,
    ln(((SELECT count(*) FROM sms_messages) + 1) / (df + 1)) AS idf
FROM ({_OCCURRENCES}) GROUP BY token"""

TFIDF = f"""
SELECT message_id, token, count(*) AS tf, count(*) * max(idf) AS tfidf
FROM ({_OCCURRENCES}) JOIN ({VOCABULARY}) USING (token) GROUP BY message_id, token"""

SPAM_MODEL = text_bayes_model(
    "SELECT message_id AS id, if(category = 'spam', 1, 0) AS label, message AS text "
    "FROM sms_messages"
)

TERM_WEIGHTS = f"""
WITH {SPAM_MODEL}
SELECT token, weight_0 AS ham_weight, weight_1 AS spam_weight, weight_1 - weight_0 AS log_odds
FROM weights"""
