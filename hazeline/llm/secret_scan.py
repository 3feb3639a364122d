"""Detect secrets in text and classify them as live or example by ownership, using only built-in Spark functions.

A real credential is specific to its owner, even if it appears in many repositories. A value shared
by many owners is a documentation sample, a test fixture or a well-known checksum.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hazeline.llm.texts import text_digest, unique_column_name, sanitize_text
from hazeline.operators.joins import join_group_aggregates
from hazeline.runtime import checkpoint_to_parquet


class Detector(NamedTuple):
    """A regex that captures a secret of at least ``min_length`` in ``value_group``, which must end the match."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


# Assignments to credential names, cloud access key ids and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
# Provider-prefixed tokens, JWTs, authorization headers, passwords in URLs, private
# keys, and long mixed-case alphanumeric strings.
EXTENDED_DETECTORS = (
    Detector(
        "provider",
        r"(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}",
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer\x20+([\w+/.=-]{16,})", 1),
    Detector("url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", 1),
    Detector("pem", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])", 1),
    Detector(
        "mixed",
        r"(?<![\w+])(?=[\w+]{32})(?=[\w+]*?\d)(?=[\w+]*?[a-z])(?=[\w+]*?[A-Z])[\w+]+={0,2}",
    ),
)
DETECTORS = (*BASE_DETECTORS, *EXTENDED_DETECTORS)

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 5

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxx|1234567|0000000"
_MIN_DISTINCT_CHARACTERS = 6
_PAGE_LENGTH = 1024
_FINDING_FIELDS = [
    "start",
    "priority",
    "end",
    "value_start",
    "kind",
    "is_base",
    "repositories",
    "owners",
    "verdict",
]


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    example_repositories: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Return each row's id and ``findings``: the secrets in its full text, sorted by start, then by detector.

    A finding has the ``start`` and ``end`` of the match and the ``value_start`` of the secret within it
    (zero-based code points, end exclusive), its ``kind``, the number of distinct ``repositories`` and
    ``owners`` in the corpus that contain the value, and a ``verdict``:

    * ``example``: found under at least ``example_owners`` owners and ``example_repositories`` repositories;
    * ``placeholder``: matches a placeholder pattern, or has very few distinct characters;
    * ``live``: specific to a few owners and looks real.

    Base detector matches are always reported. Extended detector matches are reported only if they are
    live and not contained in a base match. Null or empty text has no findings. Null counts as one
    owner and as one repository. Duplicate rows do not affect the counts and get the same findings.
    Other columns are ignored, and empty input returns no rows.
    """
    matched_df = _match_detectors(docs, repository, owner, doc_id, text)
    findings_df = _aggregate_findings_by_text(
        matched_df, example_owners, example_repositories
    )
    joined_df = matched_df.select("id", "digest").join(findings_df, "digest", "left")
    return joined_df.select(
        col("id").alias(doc_id), coalesce("findings", array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[SECRET]",
    repository: str = "doc_id",
    owner: str = "source",
    text: str = "text",
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    example_repositories: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Replace every secret value that `scan_secrets` finds, merging overlapping spans.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "found")
    matched_df = _match_detectors(docs, repository, owner, repository, text)
    findings_df = _aggregate_findings_by_text(
        matched_df, example_owners, example_repositories
    )
    starts = sort_array("findings.value_start").alias("starts")
    ends = sort_array("findings.end").alias("ends")
    findings_df = findings_df.select(struct("digest", starts, ends).alias(spans_col))
    joined_df = docs.join(
        findings_df, text_digest(text) == col(spans_col)["digest"], "left"
    )
    redacted = _replace_spans(
        sanitize_text(text),
        col(spans_col)["starts"],
        col(spans_col)["ends"],
        replacement,
    )
    return joined_df.withColumn(
        text, when(isnull(spans_col), col(text)).otherwise(redacted)
    ).drop(spans_col)


def format_spans(findings: Column) -> Column:
    """Format findings as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _replace_spans(
    text: Column, starts: Column, ends: Column, replacement: str
) -> Column:
    """Replace spans of ``text``, merging overlaps. ``starts`` and ``ends`` must each be sorted.

    Seeking to a code point requires a scan from the start of the string, so the text is first split
    into fixed-length pages. This keeps the cost linear, even for a long text with many spans.
    """

    def replace_in_pages(pages: Column) -> Column:
        def extract_substring(start: Column, end: Column) -> Column:
            first_page, last_page = (
                floor(offset / _PAGE_LENGTH).cast("int") for offset in (start, end)
            )
            page_text = array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return substring(page_text, start % _PAGE_LENGTH + 1, end - start)

        gap_starts = array_prepend(ends, 0)
        gap_ends = array_append(starts, length(text))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: when(start <= end, extract_substring(start, end)),
        )
        return array_join(gaps, replacement)

    # Wrap the pages in a single-element array so that the split is evaluated only once.
    return transform(
        array(regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_LENGTH}}}+"), 0)),
        replace_in_pages,
    )[0]


def _match_detectors(
    docs: DataFrame, repository: str, owner: str, doc_id: str, text: str
) -> DataFrame:
    """Run all detectors in a single pass over the texts.

    Spark's regex extraction returns no offsets, so each match records the length of the gap before it.
    """
    df = docs.select(
        col(doc_id).alias("id"),
        xxhash64(owner).alias("owner"),
        xxhash64(repository).alias("repository"),
        sanitize_text(text).alias("text"),
    )
    hits = {
        f"hits_{detector.kind}": regexp_extract_all("text", lit(detector.pattern), 0)
        for detector in DETECTORS
    }

    def build_matches(priority: int, detector: Detector) -> Column:
        lengths = transform(f"hits_{detector.kind}", lambda hit: length(hit))
        gaps = transform(split("text", detector.pattern), lambda gap: length(gap))
        matches = arrays_zip(
            array_repeat(lit(priority), size(lengths)).alias("priority"),
            F.slice(gaps, 1, size(lengths)).alias("gap"),
            lengths.alias("length"),
            regexp_extract_all(
                "text", lit(detector.pattern), detector.value_group
            ).alias("value"),
        )
        return when(
            size(f"hits_{detector.kind}") > 0, transform(matches, _hash_secret_value)
        ).otherwise(array())

    matches = concat(
        *(build_matches(*indexed_detector) for indexed_detector in enumerate(DETECTORS))
    )
    df = df.withColumns(hits).withColumns(
        {"digest": text_digest("text"), "matches": matches}
    )
    return checkpoint_to_parquet(
        df.select("id", "owner", "repository", "digest", "matches")
    )


def _hash_secret_value(match: Column) -> Column:
    """Replace a match's value with its hash and metadata, so the raw secret is never stored or shuffled."""
    num_distinct_chars = size(array_distinct(split(match.value, "")))
    return struct(
        match.priority.alias("priority"),
        match.gap.alias("gap"),
        match.length.alias("length"),
        length(match.value).alias("value_length"),
        text_digest(match.value).alias("candidate"),
        (
            match.value.rlike(_PLACEHOLDER_PATTERN)
            | (num_distinct_chars < _MIN_DISTINCT_CHARACTERS)
        ).alias("is_placeholder"),
    )


def _aggregate_findings_by_text(
    matched_df: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    matched_df = matched_df.filter(size("matches") > 0)
    occurrences_df = matched_df.select(
        explode("matches.candidate").alias("candidate"), "owner", "repository"
    ).distinct()
    ownership_df = (
        occurrences_df.groupBy("candidate", "owner")
        .count()
        .groupBy("candidate")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )

    exploded_df = matched_df.dropDuplicates(["digest"]).select(
        "digest", posexplode("matches")
    )
    text_window = Window.partitionBy("digest")
    detector_window = Window.partitionBy("digest", "priority").orderBy("pos")
    min_length = lit([detector.min_length for detector in DETECTORS])[col("priority")]
    spans_df = (
        exploded_df.select("digest", "pos", "col.*")
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(detector_window).cast("int")
        )
        .filter(col("value_length") >= min_length)
        .withColumns(
            {
                "start": col("end") - col("length"),
                "value_start": col("end") - col("value_length"),
                "kind": lit([detector.kind for detector in DETECTORS])[col("priority")],
                "is_base": col("priority") < len(BASE_DETECTORS),
            }
        )
        .withColumn(
            "base_reach",
            F.max(expr("if(is_base, end, 0)")).over(
                text_window.orderBy("start", "priority")
            ),
        )
    )

    is_example = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("is_placeholder"), "placeholder")
        .otherwise("live")
    )
    classified_df = join_group_aggregates(
        spans_df, ownership_df, ["candidate"]
    ).withColumn("verdict", verdict)
    reported_df = classified_df.filter(
        "is_base OR (verdict = 'live' AND end > base_reach)"
    )
    findings = sort_array(collect_list(struct(*_FINDING_FIELDS)))
    # Checkpoint so that Spark picks the join strategy from the actual size, and can split
    # a join that is skewed by a heavily duplicated text.
    return checkpoint_to_parquet(
        reported_df.groupBy("digest").agg(findings.alias("findings"))
    )
