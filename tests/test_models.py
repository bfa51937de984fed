"""Test model accuracy on holdout data and check for data leakage."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_tables_equal,
    collect_by_key,
    make_df,
    payment,
    records,
    run_sql,
)
from txnlens import schemas
from txnlens.models import (
    anomalies,
    classifier,
    features,
    forecast,
    rule_mining,
    segments,
)
from txnlens.plans.shared_sql import IS_CHARGE, DECODED, HISTORY, LABELS, SCORABLE
from txnlens.sources import tables
from txnlens.streaming.model_scoring import stream_model_scoring

SCORABLE_PAYMENTS_SQL = (
    f"WITH {HISTORY} SELECT txn_id, user_id FROM history WHERE {SCORABLE}"
)
HOLDOUT_SQL = f"""
WITH {HISTORY}, {LABELS} SELECT txn_id, label FROM history LEFT JOIN labelled USING (txn_id)
WHERE received_at > (SELECT max(received_at) FROM history) - INTERVAL 168 HOUR
"""
USER_FEATURES_SQL = f"""
WITH {HISTORY}
SELECT user_id, ln(count(*)) AS log_count, avg(ln(amount)) AS mean_log_amount,
    avg((amount > 5000)::INT) AS high_value_share,
    1 - list_max(map_values(histogram(location))) / count(*) AS away_share
FROM history WHERE user_id IS NOT NULL AND {IS_CHARGE} AND location <> '' GROUP BY user_id
"""


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(predictions: pd.DataFrame, score_col: str) -> float:
    predictions = predictions.dropna(subset="label")
    is_fraud = predictions["label"].astype(bool)
    return (
        predictions[score_col].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2
    ) / (~is_fraud).sum()


def test_classifier_meets_holdout_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    history = tables.history(spark, sample_dir)
    reviews = tables.reviews(spark, sample_dir)
    scored_df = classifier.train_and_score(history, reviews, str(tmp_path / "first"))
    roc_auc = compute_roc_auc(to_pandas(scored_df), "fraud_probability")
    assert roc_auc >= 0.85
    (metrics_file,) = (tmp_path / "first/quality").glob("part-*")
    assert json.loads(metrics_file.read_text())["roc_auc"] == pytest.approx(
        roc_auc, abs=0.01
    )
    assert PipelineModel.load(str(tmp_path / "first/model")).stages

    tagged_reviews = reviews.join(
        scored_df.select("txn_id", lit(True).alias("held_out")), "txn_id", "left"
    )
    flipped_reviews = tagged_reviews.withColumn(
        "is_fraud", col("is_fraud") != col("held_out").isNotNull()
    )
    rescored_df = classifier.train_and_score(
        history, flipped_reviews.select(reviews.columns), str(tmp_path / "second")
    )
    assert_tables_equal(rescored_df.drop("label"), scored_df.drop("label"))


def test_features_do_not_depend_on_later_payments(harsh, awkward_dir):
    history = tables.history(harsh, awkward_dir)
    before_cutoff = col("txn_id") < 2**33 + 3000
    assert_tables_equal(
        features.with_user_history(history).where(before_cutoff),
        features.with_user_history(history.where(before_cutoff)),
    )


def test_anomaly_scores_meet_auc_threshold(spark, sample_dir):
    labels = run_sql(
        sample_dir, f"WITH {LABELS} FROM labelled WHERE txn_id IS NOT NULL"
    ).to_pandas()
    assert (
        compute_roc_auc(
            to_pandas(anomalies.anomaly_scores(spark, sample_dir)).merge(labels),
            "anomaly_score",
        )
        >= 0.85
    )


def test_streaming_model_scores_large_amounts_higher_and_is_deterministic(
    spark, sample_dir
):
    inputs = run_sql(
        sample_dir,
        f"WITH {DECODED} SELECT txn_id, merchant_category, location FROM usable",
    ).to_pandas()
    predictions = to_pandas(stream_model_scoring(spark, sample_dir)).merge(inputs)
    probability = predictions["fraud_probability"]
    amount = predictions["amount"]
    assert (
        probability[amount > 5000].mean()
        >= 2 * probability[amount.between(5, 500)].mean()
    )
    grouped_by_input = predictions.groupby(
        ["amount", "merchant_category", "location"], dropna=False
    )
    assert (grouped_by_input["fraud_probability"].nunique() == 1).all()


def test_segments_are_compact(spark, sample_dir):
    users = to_pandas(segments.user_segments(spark, sample_dir))
    feature_matrix = users[list(segments.FEATURE_COLUMNS)].to_numpy()
    segment_ids = users["segment"].to_numpy()
    points = (feature_matrix - feature_matrix.mean(0)) / feature_matrix.std(0)
    centroids = np.array(
        [points[segment_ids == segment_id].mean(0) for segment_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert set(segment_ids) == set(range(5))
    assert (distances.argmin(1) == segment_ids).mean() >= 0.9
    assert (
        distances[np.arange(len(points)), segment_ids].sum() <= 0.55 * (points**2).sum()
    )


@pytest.mark.parametrize(("users", "kinds"), [(1, 1), (3, 3), (200, 1), (200, 5)])
def test_no_empty_segments_given_enough_distinct_users(spark, users, kinds):
    rows = [
        payment(user, user_id=user, amount=float(min(user, kinds)))
        for user in range(1, users + 1)
    ]
    segmented_df = segments.segment_users(
        segments.user_traits(make_df(spark, rows, schemas.HISTORY))
    )
    assert set(collect_by_key(segmented_df, "user_id", "segment").values()) == set(
        range(kinds)
    )


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, sample_dir):
    history = tables.history(spark, sample_dir)
    forecast_df = forecast.forecast_last_hours(history)
    hourly = to_pandas(forecast_df).set_index("hour_start").sort_index()
    arrivals = run_sql(
        sample_dir, f"WITH {HISTORY} SELECT received_at FROM history"
    ).to_pandas()
    counts = arrivals.set_index("received_at").resample(timedelta(hours=1)).size()
    assert hourly["actual_count"].tolist() == counts[-168:].tolist()
    mae = (hourly["forecast_count"] - hourly["actual_count"]).abs().mean()
    assert mae <= 0.8 * (counts[:-168].mean() - hourly["actual_count"]).abs().mean()

    extra_holdout_df = history.where(
        col("received_at") >= hourly.index[0].to_pydatetime()
    ).withColumn("txn_id", -col("txn_id"))
    assert_tables_equal(
        forecast.forecast_last_hours(history.union(extra_holdout_df)).drop(
            "actual_count"
        ),
        forecast_df.drop("actual_count"),
    )


def test_rule_mining_recovers_injected_pattern_as_filter_expression(spark):
    def make_pattern_payment(n: int) -> dict:
        category = "it's\\odd" if n % 3 == 0 else "food"
        return payment(
            n,
            n * 1800,
            user_id=n,
            merchant_category=category,
            amount=1.5 if n % 5 == 0 else 50.0,
        )

    history = make_df(
        spark, [make_pattern_payment(n) for n in range(1200)], schemas.HISTORY
    )
    review_rows = [
        {"review_id": n, "txn_id": n, "is_fraud": n % 15 == 0} for n in range(1200)
    ]
    (mined_rule,) = records(
        rule_mining.mine_rules(history, make_df(spark, review_rows, schemas.REVIEW))
    )
    assert mined_rule["held_out_precision"] == mined_rule["held_out_recall"] == 1
    matched_df = rule_mining.add_rule_features(history).where(mined_rule["rule"])
    assert sorted(row["txn_id"] for row in records(matched_df)) == list(
        range(0, 1200, 15)
    )


def test_mined_rules_meet_holdout_precision_and_recall_thresholds(spark, sample_dir):
    rules = records(rule_mining.learn_rule_candidates(spark, sample_dir), "rule_rank")
    true_positives = sum(
        rule["held_out_matches"] * (rule["held_out_precision"] or 0) for rule in rules
    )
    assert true_positives >= 0.5 * sum(rule["held_out_matches"] for rule in rules)
    assert rules[-1]["cumulative_recall"] >= 0.2


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "learned", "rest"),
    [
        (classifier.fraud_classifier, "fraud_probability", HOLDOUT_SQL),
        (anomalies.anomaly_scores, "anomaly_score", SCORABLE_PAYMENTS_SQL),
        (
            stream_model_scoring,
            "fraud_probability",
            f"WITH {DECODED} SELECT txn_id, user_id, amount FROM usable",
        ),
        (segments.user_segments, "segment", USER_FEATURES_SQL),
    ],
    ids=["classifier", "anomalies", "live model", "segments"],
)
def test_every_row_gets_a_finite_score(request, spark, folder, job, learned, rest):
    data_dir = request.getfixturevalue(folder)
    result = job(spark, data_dir).toArrow()
    assert_tables_equal(result.drop_columns(learned), run_sql(data_dir, rest))
    assert np.isfinite(result[learned].to_numpy()).all()


@pytest.mark.parametrize(
    "job", [forecast.throughput_forecast, rule_mining.learn_rule_candidates]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
