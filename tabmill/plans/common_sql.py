"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable


def number(text: str) -> str:
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def whole_number(text: str) -> str:
    value = f"TRY_CAST(trim({text}) AS BIGINT)"
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN {value} END"


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::DOUBLE"


def z_score(value: str) -> str:
    """Build SQL for the z-score of ``value`` over all rows of the enclosing query."""
    return f"""CASE WHEN min({value}) OVER () < max({value}) OVER ()
        THEN ({value} - avg({value}) OVER ()) / stddev_samp({value}) OVER ()
        ELSE {value} * 0 END"""


def _csv_field_pattern(separator: str) -> str:
    return f'("([^"]|"")*"|[^"{separator}][^{separator}]*|)'


def has_valid_quoting(separator: str) -> str:
    return f"regexp_full_match(raw_line || '{separator}', '({_csv_field_pattern(separator)}{separator})*')"


def split_csv_fields(separator: str) -> str:
    """Build SQL to split ``raw_line`` into a list of unquoted fields; empty ones become null."""
    return f"""list_transform(
        regexp_extract_all(raw_line || '{separator}', '{_csv_field_pattern(separator)}{separator}', 1),
        lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, ''))"""


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[^ \t\n\x0B\f\r]+')"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def label_correlations(table: str, label: str, features: Iterable[str]) -> str:
    return union_all(f"""SELECT '{feature}' AS feature, count(*) AS n,
            {correlation(feature, label)} AS correlation
        FROM {table} WHERE isfinite({feature})""" for feature in features)


def text_bayes_model(training_sql: str) -> str:
    """Build the ``weights`` and ``prior`` CTEs of a TF-IDF naive Bayes model.

    ``training_sql`` must return the columns ``id``, ``label`` and ``text``.
    """
    return f"""
    training AS (SELECT *, count(*) OVER () AS m FROM ({training_sql})),
    masses AS (
        SELECT token,
            ln((max(m) + 1) / (count(DISTINCT id) + 1)) AS idf,
            idf * count(*) FILTER (label = 0) AS mass_0,
            idf * count(*) FILTER (label = 1) AS mass_1
        FROM (SELECT id, label, m, unnest({tokens("text")}) AS token FROM training)
        GROUP BY token),
    weights AS (
        SELECT token, idf,
            ln((mass_0 + 1) / (sum(mass_0) OVER () + count(*) OVER ())) AS weight_0,
            ln((mass_1 + 1) / (sum(mass_1) OVER () + count(*) OVER ())) AS weight_1
        FROM masses),
    prior AS (
        SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1))
        FROM training)"""


def text_bayes_predictions(texts_sql: str) -> str:
    """Build SQL that returns each distinct ``text``, including null, with its ``prediction``."""
    return f"""
    SELECT text,
        ((FROM prior) + coalesce(sum(idf * (weight_1 - weight_0)), 0) > 1e-9)::INT AS prediction
    FROM (SELECT text, unnest(list_append({tokens("text")}, NULL)) AS token
          FROM (SELECT DISTINCT text FROM ({texts_sql})))
    LEFT JOIN weights USING (token)
    GROUP BY text"""
