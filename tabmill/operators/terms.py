"""Term statistics of a text column: hashed counts, vocabulary, TF-IDF and vocabulary size."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.text import run_end_positions, tokens
from tabmill.operators.projection import select_with_pushdown_barrier
from tabmill.operators.skew import LookupTable
from tabmill.storage import materialize

HASH_BUCKETS = 262_144

# 2**14 registers give the distinct count a standard error of 0.8%.
SKETCH_BITS = 14


def smoothed_idf(n_documents: int, document_frequency: Column) -> Column:
    return F.log((n_documents + 1.0) / (document_frequency + 1))


def _with_sorted_tokens(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    return select_with_pushdown_barrier(
        df, *keep_cols, F.sort_array(tokens(text_col)).alias("_tokens")
    )


def explode_tokens(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    """Return one row per ``token`` occurrence, with ``is_first`` marking its first in a document.

    Counting ``is_first`` gives document frequencies without shuffling (document, token) pairs.
    """
    occurrences = _with_sorted_tokens(df, text_col, *keep_cols).select(
        "*", F.posexplode("_tokens")
    )
    is_first = "NOT col <=> get(_tokens, pos - 1) AS is_first"
    return occurrences.selectExpr(*keep_cols, "col AS token", is_first)


def compute_term_frequencies(
    df: DataFrame, text_col: str, *keep_cols: str
) -> DataFrame:
    """Return one row per document and distinct ``token``, with its term frequency ``tf``.

    Counting within each row avoids the shuffle that exploding and grouping would need.
    """
    documents = _with_sorted_tokens(df, text_col, *keep_cols).withColumn(
        "_ends", run_end_positions(F.col("_tokens"))
    )
    return (
        documents.select("*", F.posexplode_outer("_ends"))
        .where("col IS NOT NULL")
        .selectExpr(
            *keep_cols,
            "_tokens[col - 1] AS token",
            "bigint(col - coalesce(get(_ends, pos - 1), 0)) AS tf",
        )
    )


def build_vocabulary(df: DataFrame, text_col: str) -> DataFrame:
    """Return each distinct ``token`` with ``n_occurrences``, document frequency ``df`` and ``idf``."""
    counts = (
        explode_tokens(df, text_col)
        .groupBy("token")
        .agg(F.count("*").alias("n_occurrences"), F.count_if("is_first").alias("df"))
    )
    return counts.withColumn("idf", smoothed_idf(df.count(), F.col("df")))


def tfidf(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Compute ``tf`` and ``tfidf`` per document and distinct token, without feature hashing."""
    vocabulary = materialize(
        build_vocabulary(df, text_col).selectExpr("token", "idf", "df AS n")
    )
    idf_lookup = LookupTable.of_stored(vocabulary.drop("n"), ["token"])
    terms = idf_lookup.attach(
        compute_term_frequencies(df, text_col, key_col), loads=vocabulary
    )
    return terms.select(
        key_col, "token", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def compute_hashed_term_counts(
    df: DataFrame, key_col: str, text_col: str, n_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Hash each document to a sparse vector: ``n_tokens``, ascending ``buckets`` and ``counts``."""
    hashing_tf = HashingTF(
        numFeatures=n_buckets, inputCol="_tokens", outputCol="_vector"
    )
    vector = F.unwrap_udt("_vector")
    return hashing_tf.transform(
        df.select(key_col, tokens(text_col).alias("_tokens"))
    ).select(
        key_col,
        F.size("_tokens").alias("n_tokens"),
        vector["indices"].alias("buckets"),
        vector["values"].cast("array<int>").alias("counts"),
    )


def build_vocabulary_sketches(
    df: DataFrame, text_col: str, group_col: str
) -> DataFrame:
    """Compute ``n_documents``, ``n_tokens`` and a mergeable HyperLogLog token ``sketch`` per group."""
    occurrences = df.select(
        group_col, F.posexplode_outer(tokens(text_col)).alias("place", "token")
    )
    return occurrences.groupBy(group_col).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_documents"),
        F.count("token").alias("n_tokens"),
        F.hll_sketch_agg("token", SKETCH_BITS).alias("sketch"),
    )
