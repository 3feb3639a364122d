import random

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.functions import avg, col, lit

from hazeline.llm import jobs, quality
from hazeline.llm.decision_lists import Condition, DecisionList, learn_decision_list
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_document_table,
    make_documents_df,
    with_conflicting_columns,
)


def compute_reference_statistics(docs: pa.Table) -> pa.Table:
    return pa.table(
        duckdb.connect()
        .register("documents", docs)
        .sql(jobs.get_reference_sql("text_statistics"))
    )


def test_job_matches_reference_statistics_and_labels(spark, corpus, corpus_dir, labels):
    result = jobs.quality_verdicts(spark, corpus_dir).toArrow()
    assert_same_rows(result, compute_reference_statistics(corpus))
    rows = result.to_pylist()
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    evaluated_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean(
            [row["kept"] == labels[row["doc_id"]]["quality"] for row in evaluated_rows]
        )
        >= 0.98
    )


def test_learned_rules_generalize_to_held_out_labels(spark, corpus_dir):
    statistics_df = quality.with_text_statistics(jobs.DOCUMENTS.read(spark, corpus_dir))
    labelled_df = statistics_df.join(jobs.LABELS.read(spark, corpus_dir), "doc_id")
    rules = quality.learn_quality_rules(labelled_df.where("doc_id % 2 = 0"))
    evaluated_df = quality.apply_quality_rules(
        labelled_df.where("doc_id % 2 = 1"), rules
    ).where("NOT base_failed")
    keep_rate_by_label = dict(
        evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.2


def test_repetitive_text_statistics_match_reference_sql(spark):
    rng = random.Random(5)
    fragments = ["a", "b", "#é", " ", " ", " ", " ", "\n", "\r\n", "\x0b"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 90)))
        for doc_id in range(400)
    ]
    statistics_df = quality.with_text_statistics(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        quality.apply_quality_rules(statistics_df, DecisionList()),
        compute_reference_statistics(make_document_table(rows)),
    )


def test_sequential_covering_learns_threshold_and_conjunction_despite_label_noise(
    spark,
):
    rng = np.random.default_rng(2)
    statistics = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "noise"])
    true_labels = (
        (statistics.a > 0.85) | ((statistics.b <= 0.3) & (statistics.c > 0.6))
    ).to_numpy()
    rules = learn_decision_list(
        statistics[:4000], (true_labels ^ (rng.random(6000) < 0.03))[:4000]
    )
    assert {
        frozenset(condition.statistic for condition in rule) for rule in rules.rules[:2]
    } == {frozenset("a"), frozenset("bc")}
    assert len(rules.rules) <= 4

    held_out_df = spark.createDataFrame(statistics.assign(truth=true_labels)[4000:])
    assert (
        held_out_df.where(rules.fired_rule().isNotNull() != col("truth")).count() <= 20
    )


def test_first_matching_rule_fires(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 1.5), Condition("id", False, 2.0)),
            (Condition("id", True, 0.5),),
        )
    )
    fired_rules = spark.range(4).select(rules.fired_rule()).collect()
    assert [row[0] for row in fired_rules] == [
        None,
        "id > 0.5",
        "id > 1.5 AND id <= 2.0",
        "id > 0.5",
    ]


def test_learns_no_rules_from_empty_input_single_class_or_constant_feature(spark):
    empty_df = quality.with_text_statistics(make_documents_df(spark, [])).withColumn(
        "quality", lit(0)
    )
    assert quality.learn_quality_rules(empty_df).rules == ()
    assert (
        learn_decision_list(pd.DataFrame({"a": range(20)}), np.ones(20, bool)).rules
        == ()
    )
    assert (
        learn_decision_list(pd.DataFrame({"a": [1.0] * 20}), np.arange(20) < 10).rules
        == ()
    )
