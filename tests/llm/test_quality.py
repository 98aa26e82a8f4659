import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.quality import (
    STATISTICS,
    fit_quality_rules,
    score_quality,
    with_statistics,
)
from tallyhouse.llm.queries import quality_scores
from tallyhouse.llm.rule_ensemble import fit_rule_ensemble
from tallyhouse.sources.tables import read_table
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_short_and_empty_texts(spark):
    stats_df = with_statistics(
        make_documents(spark, ["Go go go.\n\n42 42 ##\n42 42 ##", None, ""])
    ).select(*STATISTICS)
    short_text_row, *empty_text_rows = stats_df.collect()
    assert short_text_row == pytest.approx(
        (9, 28 / 9, 3, 5 / 9, 2 / 3, 2 / 9, 1, 1 / 9, 8 / 9, 4 / 9, 1 / 9)
    )
    assert {value for row in empty_text_rows for value in row} == {0}


def test_learns_conjunction_from_noisy_labels_with_few_rules(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )
    labels = ((train_features["a"] > 0.3) & (train_features["b"] < 0.6)) ^ (
        rng.random(3000) < 0.05
    )
    ensemble = fit_rule_ensemble(train_features, labels.astype(float), penalty=0.2)
    scored_df = spark.createDataFrame(pa.table(test_features)).withColumn(
        "score", ensemble.score()
    )
    assert (
        scored_df.filter("(score > 0.5) = (a > 0.3 AND b < 0.6)").count() > 0.99 * 3000
    )
    assert len(ensemble.weights) < 25
    assert "a > 0." in str(ensemble).splitlines()[1]


def test_scoring_handles_edge_case_rows_and_labels_without_python_udfs_or_shuffle(
    spark,
):
    good_texts = [generate_text(seed, 80) for seed in range(30)]
    spam_texts = [f"BUY{seed} NOW!! " * 40 for seed in range(30)]
    texts = [
        *good_texts,
        *spam_texts,
        generate_text(99, 100_000),
        *EDGE_CASE_TEXTS,
        good_texts[0],
    ]
    stats_df = with_statistics(
        with_conflicting_columns(
            make_documents(spark, texts), "words", "n_words", "score", "quality"
        )
    )
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(0, 60, 2)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 0),
    ]
    rules = fit_quality_rules(stats_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_df = score_quality(stats_df, rules)
    rows = scored_df.collect()
    assert [row.predicted for row in rows[:61]] == [1] * 30 + [0] * 30 + [1]
    assert (
        all(0 <= row.score <= 1 and row.words == "mine" for row in rows)
        and rows[-1].score == rows[0].score
    )
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)


def test_training_sample_is_capped_and_too_few_labels_give_constant_score(spark):
    stats_df = with_statistics(
        make_documents(spark, [generate_text(seed, 9) for seed in range(200)])
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(200)], LABELS_SCHEMA
    )
    assert fit_quality_rules(
        stats_df, labels_df, max_examples=9
    ).intercept == pytest.approx(np.log(10))
    empty_model = fit_quality_rules(stats_df.limit(0), labels_df.limit(0))
    assert {row.score for row in score_quality(stats_df, empty_model).collect()} == {
        0.5
    }
    assert score_quality(stats_df.limit(0), empty_model).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    eval_df = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
    )
    recalls = (
        eval_df.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")).alias("recall"))
        .collect()
    )
    assert len(recalls) == 2 and min(row.recall for row in recalls) > 0.9
