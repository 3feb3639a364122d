"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from hazeline.llm import (
    bpe,
    chat,
    language,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    quality,
    secret_scan,
    toxicity,
)
from hazeline.llm.sampling import assign_fold
from hazeline.llm.texts import repartition_small_scan
from hazeline.llm.vocabulary import resolve_tokenizer_path
from hazeline.runtime import checkpoint_to_parquet
from hazeline.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
SEPARATOR_ID = 2
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents are excluded from training and flagged ``held_out``."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=3, fold=1)
    )
    train_docs = DOCUMENTS.read(spark, data_dir).filter(~_is_held_out(folds=3, fold=1))
    model = language.fit_language_model(
        train_docs, resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir)
    )
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return per-document line counts and a checksum of the remaining text."""
    docs = line_dedup.drop_repeated_lines(
        DOCUMENTS.read(spark, data_dir), min_documents=10, min_length=1
    )
    return docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and of the decoded text."""
    encoded = bpe.encode(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(RANKS_FILE, tokenizer_dir),
        round_trip=True,
    )
    checksums = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *checksums)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum in place of its token ids."""
    pieces = build_document_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack_items(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum ``doc_id``."""
    return near_dedup.find_duplicate_clusters(DOCUMENTS.read(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating documents as repositories and sources as their owners.

    The per-kind counts and the checksum cover the base findings. ``spans`` lists all findings,
    ``n_live`` counts those that appear to be live, and ``n_example`` counts widely copied examples.
    """

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    return secret_scan.scan_secrets(_read_documents(spark, data_dir, "source")).select(
        "doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in secret_scan.BASE_DETECTORS
        ),
        sha2(
            secret_scan.format_spans(
                F.filter("findings", lambda finding: finding.is_base)
            ),
            256,
        ).alias("base_sha256"),
        secret_scan.format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, excluding itself, of each embedding whose id is divisible by 20."""
    # Infer the schema, since the vectors may be stored in single or double precision.
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = neighbours.build_index(embeddings, NUM_NEIGHBOURS)
    return neighbours.search(
        index, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it is kept, and the learned rule that rejects it, if any."""
    statistics = checkpoint_to_parquet(
        quality.with_text_statistics(_read_documents(spark, data_dir)).drop("text")
    )
    rules = quality.learn_quality_rules(
        statistics.distinct().join(LABELS.read(spark, data_dir).distinct(), "doc_id")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    classified = quality.apply_quality_rules(statistics, rules)
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as reply chains, with quotes stripped."""
    return chat.build_transcripts(CONVERSATIONS.read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans.

    A quarter of the documents are excluded from training and flagged ``held_out``.
    """
    model = train_toxicity_model(
        DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir)
    )
    scored = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id",
        _is_held_out(folds=4, fold=2).alias("held_out"),
        "score",
        "predicted",
        "spans",
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the model used by `toxicity_scores`, excluding the held-out fold."""
    return toxicity.fit_toxicity_model(
        docs, labels.filter(~_is_held_out(folds=4, fold=2))
    )


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into the pieces that `packed_pieces` packs into sequences."""
    return packing.tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_LENGTH,
        SEPARATOR_ID,
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query from ``sql/`` that defines a job's result, or the part of it that is exact."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return repartition_small_scan(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text", *extra_columns)
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return assign_fold("doc_id", folds).eqNullSafe(fold)
