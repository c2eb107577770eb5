"""End-to-end tests for the command-line jobs, from input files to written output."""

import csv
import os
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import PipelineModel

from tabmill.jobs import (
    campaign_refusals,
    car_clusters,
    car_name_index,
    card_default_study,
    card_intake,
    card_stream,
    default_model,
    default_scoring,
    delivery_drift,
    embedding_classes,
    file_intake,
    flower_species,
    fuel_economy,
    new_users,
    post_stream,
    rating_prediction,
    rating_split,
    recommendations,
    run_query,
    spam_filter,
    spam_scoring,
)
from tabmill.plans import (
    campaign_sql,
    cards_sql,
    cars_sql,
    flowers_sql,
    fuel_sql,
    uploads_sql,
)
from tabmill.plans.campaign import CAMPAIGN_CSV
from tabmill.plans.cars import CAR_CSV
from tabmill.plans.flowers import FLOWER_CSV
from tabmill.plans.fuel import FUEL_CSV
from tabmill.plans.messages import MESSAGE_CSV
from tabmill.plans.ratings import RATING_CSV
from tabmill.streaming.cards_sql import DEFAULT_RATES
from tests import brute_force
from tests.support import (
    accuracy,
    assert_rows,
    assert_proportion,
    collect_tuples,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("spark")


class Workspace:
    """Exports sample tables as input files, runs a job on them and reads its output."""

    def __init__(self, data_dir, path):
        self.data_dir = data_dir
        self.path = path
        self.output = path / "output"

    def parquet(self, table):
        return f"{self.data_dir}/{table}.parquet"

    def csv(self, table, layout):
        records = self.sql(
            f"SELECT COLUMNS(lambda name: name IN {layout.names}) FROM {table}"
        )
        with open(self.path / "input.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, delimiter=layout.separator)
            if layout.has_header:
                writer.writerow(field.header_name.upper() for field in layout.fields)
            writer.writerows(collect_tuples(records))
        return file.name

    def lines(self, table):
        lines = self.sql(f"SELECT raw_line FROM {table}")["raw_line"].to_pylist()
        (self.path / "input.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
        return self.path / "input.txt"

    def sql(self, query):
        return run_sql(self.data_dir, query)

    def run(self, job, *args):
        job.main([*map(str, args), "--output", str(self.output)])
        return {path.name for path in self.output.iterdir()}

    def result(self, name):
        return pq.read_table(self.output / name).to_pandas()

    def assert_result(self, name, reference_sql):
        expected = self.sql(reference_sql)
        actual = pq.read_table(self.output / name, columns=expected.column_names)
        assert_rows(actual, collect_tuples(expected))

    def assert_confusion_is_of_test_rows(self):
        holdout = self.result("predictions").query("split == 'test'")
        assert self.result("confusion")["n"].sum() == len(holdout) > 0
        assert_allclose(self.result("confusion")["accuracy"], accuracy(holdout))


@pytest.fixture
def work(small_dir, tmp_path):
    return Workspace(small_dir, tmp_path)


def test_fuel_economy(work):
    work.run(fuel_economy, work.csv("fuel_tests", FUEL_CSV))
    work.assert_result("correlations", fuel_sql.MPG_CORRELATIONS)
    rows = work.result("predictions")
    train = rows.query("split == 'train'")
    coefs = work.result("coefficients")
    assert_allclose(
        work.result("row_counts"), [[len(rows), len(train), len(rows) - len(train)]]
    )
    expected = brute_force.fit_least_squares(train[coefs["term"][1:]], train["mpg"])
    assert_allclose(coefs["coefficient"], expected)


def test_car_name_index(work):
    assert "index" in work.run(car_name_index, work.csv("fuel_tests", FUEL_CSV))
    joined = work.result("records").merge(
        work.result("encoded"), on="test_id", how="left"
    )
    assert list(joined["decoded_name"]) == list(joined["car_name"])


def test_flower_species(work):
    outputs = work.run(flower_species, work.csv("flower_samples", FLOWER_CSV))
    assert {"rules", "tree_summary"} <= outputs
    work.assert_result("species_counts", flowers_sql.SPECIES_INDEX)
    work.assert_result("correlations", flowers_sql.SPECIES_CORRELATIONS)
    work.assert_confusion_is_of_test_rows()


def test_campaign_refusals(work):
    contacts_path = work.csv("campaign_contacts", CAMPAIGN_CSV)
    outputs = work.run(campaign_refusals, contacts_path, "--train-share", 0.4)
    assert {"components", "row_counts", "rules"} <= outputs
    assert_proportion(work.result("predictions")["split"] == "train", 0.4)
    work.assert_result("correlations", campaign_sql.REFUSAL_CORRELATIONS)
    work.assert_confusion_is_of_test_rows()


def test_car_clusters(work):
    work.run(car_clusters, work.csv("car_specs", CAR_CSV), "--clusters", 3)
    work.assert_result("moments", cars_sql.FEATURE_MOMENTS)
    work.assert_result("row_count", "SELECT count(*) AS n_rows FROM car_specs")
    sizes = work.result("predictions")["cluster_id"].value_counts()
    assert list(work.result("clusters")["n"]) == list(sizes[[0, 1, 2]])


def test_embedding_classes(work):
    work.run(embedding_classes, work.parquet("embeddings"))
    work.assert_confusion_is_of_test_rows()


def test_spam_filter(work, spark):
    work.run(spam_filter, work.csv("sms_messages", MESSAGE_CSV))
    work.assert_confusion_is_of_test_rows()
    messages_df = spark.read.parquet(f"{work.output}/records")
    rescored_df = PipelineModel.load(f"{work.output}/model").transform(messages_df)
    predictions = work.result("predictions")[["message_id", "prediction"]]
    assert_rows(rescored_df.select(*predictions), predictions.itertuples(index=False))


def test_spam_scoring(work):
    messages_path = work.csv("sms_messages", MESSAGE_CSV)
    work.run(
        spam_scoring,
        messages_path,
        "--train",
        messages_path,
        "--model",
        work.path / "model",
    )
    scores = work.result("scores")
    assert accuracy(scores.assign(label=scores["category"] == "spam")) > 0.9


def test_card_intake(work):
    work.run(card_intake, work.lines("card_lines"))
    accounts_sql = f"SELECT * EXCLUDE (line_id) FROM ({cards_sql.PARSED_ACCOUNTS})"
    work.assert_result("accounts", accounts_sql)
    work.assert_result(
        "quarantine", f"SELECT reason, raw_line FROM ({cards_sql.REJECTED_LINES})"
    )
    work.assert_result("reject_counts", cards_sql.REJECT_COUNTS)


def test_card_default_study(work):
    outputs = work.run(card_default_study, work.lines("card_lines"))
    assert {"rates_by_sex", "rates_by_pay_delay"} <= outputs
    work.assert_result("rates_by_marriage_education", DEFAULT_RATES)
    accuracies = work.result("confusion").groupby("model")["accuracy"].first()
    for model, split_col in {
        "tree": "split",
        "forest": "split",
        "bayes": "bayes_split",
    }.items():
        holdout = work.result("predictions").query(f"{split_col} == 'test'")
        assert accuracies[model] == pytest.approx(
            accuracy(holdout, f"{model}_prediction")
        )


@pytest.mark.parametrize("model", default_model.MODELS)
def test_default_model(work, model):
    work.run(default_model, work.parquet("card_accounts"), "--model", model)
    work.assert_confusion_is_of_test_rows()


def test_default_scoring_reuses_saved_model_without_training_data(work):
    input_path = str(work.lines("card_lines"))
    model_path = f"{work.path}/model"
    default_scoring.main(
        [input_path, "--model", model_path, "--train", work.parquet("card_accounts")]
    )
    work.run(default_scoring, input_path, "--model", model_path)
    scorable_sql = cards_sql.with_feature_list(cards_sql.PARSED_ACCOUNTS)
    work.assert_result("scores", f"SELECT custid FROM ({scorable_sql})")
    scores = work.result("scores")
    assert list(scores["prediction"]) == list(scores["probability"] > 0.5)
    assert set(work.result("cutoffs")["cutoff"]) <= set(scores["probability"])


def test_delivery_drift(work):
    work.run(
        delivery_drift,
        work.lines("card_lines"),
        "--baseline",
        work.parquet("card_accounts"),
    )
    drift = work.result("drift")
    assert len(drift) == 23 and drift["file_path"].str.endswith("input.txt").all()
    assert drift["distance"].between(0, 0.3).all()


def test_unrecognized_header_is_rejected_unless_mapped_by_position(work):
    path = Path(work.csv("flower_samples", FLOWER_CSV))
    _, body = path.read_text().split("\n", 1)
    path.write_text(
        f"Sepal.Length,Sepal.Width,Petal.Length,Petal.Width,Species\n{body}"
    )
    with pytest.raises(
        ValueError, match="sepallength, sepalwidth, petallength, petalwidth;"
    ):
        flower_species.main([str(path)])
    work.run(flower_species, path, "--by-position")
    assert len(work.result("headers")["missing"][0]) == 4
    work.assert_confusion_is_of_test_rows()


def test_rating_prediction(work):
    work.run(rating_prediction, work.csv("ratings", RATING_CSV))
    holdout = work.result("predictions").query("split == 'test'")
    rmse = (holdout["rating"] - holdout["prediction"]).pow(2).mean() ** 0.5
    assert_allclose(
        work.result("holdout_error")[["n_test", "rmse"]], [[len(holdout), rmse]]
    )


def test_rating_split(work):
    work.run(rating_split, work.parquet("ratings"), "--train-share", 0.5, "--seed", 3)
    assert_proportion(work.result("")["split"] == "train", 0.5)


def test_recommendations(work):
    model_path = work.path / "model"
    work.run(
        recommendations,
        work.parquet("ratings"),
        "--model",
        model_path,
        "--fit",
        "--top",
        2,
    )
    top_items = work.result("recommendations")
    assert set(top_items["place"]) == {1, 2}
    assert top_items.merge(
        work.sql("FROM ratings WHERE isfinite(rating)").to_pandas()
    ).empty

    (work.path / "new.csv").write_text(
        f"1,{top_items['item_id'][0]},9\n1,-5,9\n2,-5,9\n"
    )
    work.run(new_users, work.path / "new.csv", "--model", model_path, "--top", 2)
    expected = "SELECT 1 AS user_id, 1 AS n_ratings, unnest([NULL, 1, 2]) AS place"
    work.assert_result("scores", expected)


def test_file_intake_reads_json_lines(work):
    work.run(file_intake, work.lines("customer_lines"), "--feed", "customer")
    work.assert_result(
        "records", f"SELECT * EXCLUDE (line_id) FROM ({uploads_sql.CUSTOMERS})"
    )


def test_file_intake_reports_unexpected_columns(work):
    (work.path / "cars.csv").write_text("colour,MAKE\nred,acme\n")
    work.run(file_intake, work.path / "cars.csv", "--feed", "car")
    work.assert_result("records", "SELECT 2 AS line_no, 'acme' AS make")
    work.assert_result("headers", "SELECT ['colour'] AS surplus")


@pytest.mark.parametrize(
    ("job", "task", "table", "training", "column"),
    [
        (post_stream, "window-counts", "post_stream", None, "window_lines"),
        (
            post_stream,
            "sentiment-trend",
            "post_stream",
            "movie_posts",
            "positive_share",
        ),
        (card_stream, "rates", "card_lines", None, "per_default"),
        (card_stream, "scores", "card_lines", "card_accounts", "prediction"),
    ],
)
def test_stream_jobs(work, capsys, job, task, table, training, column):
    pq.write_to_dataset(pq.read_table(work.parquet(table)), work.path / "inbox")
    args = ["--train", work.parquet(training)] if training else []
    outputs = work.run(job, work.path / "inbox", "--task", task, *args)
    assert {"checkpoint", "output"} <= outputs
    assert column in capsys.readouterr().out


def test_card_stream_reads_csv_files(work):
    (work.path / "inbox").mkdir()
    work.lines("card_lines").rename(work.path / "inbox" / "cards.csv")
    work.run(card_stream, work.path / "inbox", "--task", "rates", "--format", "text")
    work.assert_result("output", DEFAULT_RATES)


def test_post_stream_reads_text_files(work):
    # These posts are synthetic test data.
    train_path = work.path / "labelled.csv"
    input_path = work.path / "inbox" / "posts.txt"
    train_path.write_text("positive,a great film\nnegative,a dull film\n")
    input_path.parent.mkdir()
    input_path.write_text("Great cast\nso dull\n")
    os.utime(input_path, (0, datetime(2025, 3, 3, 12, tzinfo=UTC).timestamp()))
    options = ["--task", "sentiment", "--format", "text", "--train", train_path]
    work.run(post_stream, input_path.parent, *options)
    work.assert_result(
        "output",
        """SELECT TIMESTAMP '2025-03-03 12:00' AS received_at,
            unnest(['positive', 'negative']) AS sentiment""",
    )


def test_queries_are_listed_with_descriptions(capsys):
    run_query.main([])
    assert (
        "default_rate_by_sex\n    How many card holders default"
        in capsys.readouterr().out
    )


def test_query_runs_in_subprocess(work):
    args = ["default_rate_by_sex", work.data_dir, "--output", work.output]
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "tabmill", *args], cwd=repo_root, check=True, timeout=300
    )
    work.assert_result("default_rate_by_sex", cards_sql.RATES_BY_SEX)
