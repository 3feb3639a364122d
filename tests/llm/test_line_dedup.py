import random
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from hazeline.llm import jobs, line_dedup
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_job_matches_reference_sql(spark, corpus, corpus_dir):
    expected = (
        duckdb.connect()
        .register("documents", corpus)
        .sql(jobs.get_reference_sql("repeated_lines"))
    )
    assert_same_rows(jobs.repeated_lines(spark, corpus_dir), pa.table(expected))


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (1, True), (4, True)]
)
def test_deduplication_is_exact_across_batch_and_partition_boundaries(
    spark, configure, min_documents, keep_first
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 13})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    doc_lines = [
        [f"line {int(rng.paretovariate(0.5))}" for _ in range(12)] for _ in range(60)
    ]
    occurrences = defaultdict(list)
    for doc_id, lines in enumerate(doc_lines):
        for position, line in enumerate(lines):
            occurrences[line].append((doc_id, position))

    def should_keep(line: str, occurrence: tuple[int, int]) -> bool:
        return len(dict(occurrences[line])) < min_documents or (
            keep_first and occurrence == occurrences[line][0]
        )

    expected_lines = [
        [
            line
            for position, line in enumerate(lines)
            if should_keep(line, (doc_id, position))
        ]
        for doc_id, lines in enumerate(doc_lines)
    ]
    docs_df = make_documents_df(spark, list(enumerate(map("\n".join, doc_lines))))
    result_df = line_dedup.drop_repeated_lines(
        docs_df, min_documents, keep_first=keep_first
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(enumerate(map("\n".join, expected_lines)))


def test_keys_normalize_only_ascii_case_and_surrounding_ascii_whitespace(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "Menu\n\nÉté\n x\nkeep"), (2, "\t MENU\r\n\nété\nx\nmenu\nmenu\nlast")],
    )
    assert sorted(
        row.keep_runs for row in line_dedup.build_keep_bitmaps(docs_df, 2).collect()
    ) == [[0, 1], [0, 1, 3, 2]]
    result_df = line_dedup.drop_repeated_lines(with_conflicting_columns(docs_df), 2)
    assert to_sorted_tuples(
        result_df.select("text", "n_lines", "n_dropped", "lines").collect()
    ) == to_sorted_tuples(
        [("\nÉté\n x\nkeep", 5, 1, "mine"), ("\nété\nx\nlast", 7, 3, "mine")]
    )


def test_duplicate_rows_count_as_one_document_and_are_preserved(spark):
    rows = [(1, "same")] * 12 + make_edge_case_rows()
    result_df = line_dedup.drop_repeated_lines(make_documents_df(spark, rows))
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples((doc_id, text or "") for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.drop_repeated_lines(make_documents_df(spark, [])).count() == 0
