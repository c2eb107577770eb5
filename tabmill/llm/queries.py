"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.llm.credentials import RULES, find_credentials
from tabmill.llm.decontamination import find_leaks, split_answers
from tabmill.llm.documents import in_fold
from tabmill.llm.fingerprints import fingerprint
from tabmill.llm.language import TrigramModel, identify_languages
from tabmill.llm.lines import deduplicate_lines
from tabmill.llm.mixing import DOCUMENT_KEYS, MixPlan
from tabmill.llm.near_duplicates import find_duplicate_classes
from tabmill.llm.perplexity import score_documents
from tabmill.llm.pseudonyms import pseudonymize
from tabmill.llm.quality import MIN_SCORE, QualityClassifier
from tabmill.sources.tables import read_table

# The `in_fold` folds held out when training each model.
QUALITY_HOLDOUT, LANGUAGE_MODEL_HOLDOUT = 0, 1

# The sample key is public, so anyone can reverse its pseudonyms. Configure a secret for real data.
PSEUDONYM_KEY_SETTING = "spark.tabmill.pseudonyms.secret"
SAMPLE_PSEUDONYM_KEY = "for sample data only"


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential counts and spans, formatted as ``kind:start:end``.

    ``base_sha256`` hashes only the strong matches; ``spans`` also includes linked weak matches.
    """
    docs = read_table(spark, data_dir, "documents")
    span = F.struct(
        "start", "rank", F.concat_ws(":", "kind", "start", "end").alias("label")
    )

    def concat_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    count_conditions = {
        f"n_{rule.kind}": F.col("kind") == rule.kind
        for rule in RULES
        if not rule.is_weak
    }
    findings_by_doc = find_credentials(docs).groupBy(F.col("doc_id").alias("found_in"))
    summary = findings_by_doc.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        concat_span_labels(F.when(~F.col("is_weak"), span)).alias("base"),
        concat_span_labels(span).alias("spans"),
        F.count_if(F.size("partners") > 0).alias("n_linked"),
    )
    return (
        docs.select("doc_id")
        .join(summary, F.expr("doc_id <=> found_in"), "left")
        .select(
            "doc_id",
            *(F.zeroifnull(name).alias(name) for name in count_conditions),
            F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
            F.coalesce("spans", F.lit("")).alias("spans"),
            F.zeroifnull("n_linked").alias("n_linked"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in the mix."""
    mix = MixPlan.plan(read_table(spark, data_dir, "documents"))
    usage_by_doc = (
        mix.uses()
        .groupBy(DOCUMENT_KEYS)
        .agg(F.sum("taken").alias("taken"), F.min("shard").alias("first_shard"))
    )
    return mix.documents.join(usage_by_doc, DOCUMENT_KEYS, "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "zeroifnull(taken) AS taken",
        "first_shard",
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_answers(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every benchmark item found in a document, with its score and overlaps."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is retained."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the replacements made."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, SAMPLE_PSEUDONYM_KEY)
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.withColumn("n_replaced", F.size("findings").cast("bigint"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a Pitman-Yor model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, ~in_fold(LANGUAGE_MODEL_HOLDOUT)).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a trigram model trained on the documents."""
    model = TrigramModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    labels = read_table(spark, data_dir, "labels").where(~in_fold(QUALITY_HOLDOUT))
    docs = read_table(spark, data_dir, "documents")
    return QualityClassifier.fit(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        in_fold(QUALITY_HOLDOUT).alias("held_out"),
        fit_quality_classifier(spark, data_dir).score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fingerprint of each document that is independent of paragraph order."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of dropped duplicate lines and a hash of the remaining text."""
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
