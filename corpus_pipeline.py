"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hazeline.llm import jobs, line_dedup, near_dedup, packing, secret_scan, toxicity
from hazeline.llm.texts import repartition_small_scan
from hazeline.runtime import checkpoint_to_parquet

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop the documents predicted to be toxic.

    Null and empty texts are scored as having no tokens, and duplicate rows get the same prediction.
    This stage and the next three drop extra columns and return an empty result for empty input.
    """
    model = jobs.train_toxicity_model(docs, jobs.LABELS.read(spark, sf_dir))
    return (
        toxicity.score_toxicity(repartition_small_scan(docs), model)
        .filter("predicted = 0")
        .select(DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. All rows are kept, and null text becomes empty."""
    return _recompute_n_chars(
        line_dedup.drop_repeated_lines(docs, min_documents=10, min_length=1)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Identical rows count as duplicates, as do all texts with no words."""
    return near_dedup.drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the value of every detected secret. All rows are kept, and null text stays null."""
    return _recompute_n_chars(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk of each input row, with its position in a training sequence and its packed ``ids``.

    Null or empty text yields only the separator token, and empty input yields no rows.
    """
    pieces = packing.pack_items(
        jobs.build_document_pieces(repartition_small_scan(docs)), jobs.SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each stage's output to shared storage."""
    docs = jobs.DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
