import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_document_table,
    make_edge_case_rows,
    write_table,
)


@pytest.fixture(scope="session")
def corpus(samples) -> pa.Table:
    """Return 1,000 sample documents plus the edge-case rows."""
    sample_table = pq.read_table(samples / "sf0.01" / "documents.parquet").cast(
        DOCUMENT_SCHEMA
    )
    return pa.concat_tables([sample_table, make_document_table(make_edge_case_rows())])


@pytest.fixture(scope="session")
def labels(samples) -> dict[int, dict]:
    """Return the sample labels, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(samples / "sf0.01" / "labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_dir(samples, corpus, tmp_path_factory) -> str:
    """Create a data directory with the `corpus` and the other sample tables."""
    directory = tmp_path_factory.mktemp("corpus")
    write_table(directory, "documents", corpus)
    for name in ("labels", "embeddings", "conversations"):
        shutil.copyfile(
            samples / "sf0.01" / f"{name}.parquet", directory / f"{name}.parquet"
        )
    return str(directory)
