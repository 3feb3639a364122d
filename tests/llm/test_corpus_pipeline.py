"""The insults and the password in this file are synthetic test data."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from hazeline.llm import jobs
from hazeline.llm.vocabulary import resolve_tokenizer_path
from hazeline.runtime import checkpoint_to_parquet
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_document_table,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_table,
)

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(100)}
    rows = [
        (doc_id, f"{text}\nAll rights reserved.")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, f"grawlix {generate_text(doc_id, 60)} grawlix\n* * *")
        for doc_id in range(100, 130)
    ]
    rows += [
        (200, f"{clean_texts[7]} reposted"),
        (201, f"{generate_text(201, 40)}\n* * *\npassword=made-up-value"),
    ]
    labels = [{"doc_id": doc_id, "toxic": int(doc_id >= 100)} for doc_id in range(125)]
    write_table(
        tmp_path, "documents", make_document_table(rows + make_edge_case_rows())
    )
    write_table(tmp_path, "labels", pa.Table.from_pylist(labels, LABEL_SCHEMA))

    docs_df = jobs.DOCUMENTS.read(spark, str(tmp_path))
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == DOCUMENT_SCHEMA.names
        docs_df = checkpoint_to_parquet(
            stage(spark, with_conflicting_columns(docs_df), str(tmp_path))
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    pieces = docs_df.filter("doc_id < 9000").collect()
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    }
    assert decoded_texts == clean_texts | {
        201: f"{generate_text(201, 40)}\n* * *\npassword=[SECRET]"
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_table(tmp_path, "documents", make_document_table([]))
    write_table(tmp_path, "labels", LABEL_SCHEMA.empty_table())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
