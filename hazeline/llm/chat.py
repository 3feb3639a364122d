"""Build chat transcripts from threads in which replies quote their parent, such as email and forums.

Messages are parsed without a shuffle. Ordering, linking and branching then use only ids and
hashes, and the texts are joined back only for rendering.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from hazeline.llm.texts import sanitize_text, with_computed_columns
from hazeline.operators.components import with_connected_component
from hazeline.operators.joins import join_null_safe, semi_join, join_group_aggregates
from hazeline.operators.ranking import with_row_number
from hazeline.runtime import checkpoint_to_parquet, register_pickle_by_value

register_pickle_by_value(__name__)

MESSAGES_PER_PART = 128
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|schrieb\b.{0,80}|a écrit|escribió)\s*:\s*$", re.IGNORECASE
)
_CODE_FENCE_PATTERN = re.compile(r"[ \t]*(?:```|~~~)")
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s|(?<=[。！？])|\n[ \t\r]*\n")
_WORD_PATTERN = re.compile(r"\w+")
_PARSED_SCHEMA = "text string, own array<bigint>, quotes array<struct<level: int, passage: bigint, words: int>>"
_QUOTE_TYPE = pa.struct(
    {"level": pa.int32(), "passage": pa.int64(), "words": pa.int32()}
)


def build_transcripts(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
    **columns: str,
) -> DataFrame:
    """Combine `link_replies` and `build_reply_chains` without shuffling the texts between the two steps.

    ``columns`` overrides the input column names, as in `link_replies`.
    """
    parsed = _parse_messages(messages, **columns)
    return _render_chains(
        parsed,
        _build_chain_steps(
            checkpoint_to_parquet(_resolve_parents(parsed)), messages_per_part
        ),
        template,
    )


def link_replies(
    messages: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Return one row per message, with its quotes stripped and its parent message resolved.

    The output columns are ``conv_id``, ``turn``, ``role``, ``text``, ``position`` (1-based within the
    conversation), ``parent`` (a position; null for the first message) and ``quote_level``. Each quoted
    sentence or line is matched to the first message in the conversation that contains it unquoted,
    ignoring case, punctuation and wrapping. The parent is the earlier message with the most words
    quoted at the shallowest level, with ties going to the latest. If no quote matches, the parent is
    the previous message and the level is null.

    Duplicate rows are deduplicated. Ties on ``turn`` are broken by role and text hash, and null turns
    sort last. Rows with a null ``conv_id`` form one conversation, and null text is treated as empty.
    Lines in fenced code blocks are not treated as quotes. Other columns are ignored, and empty input
    returns no rows.
    """
    parsed = _parse_messages(messages, conv_id, turn, role, text)
    linked = parsed.join(_resolve_parents(parsed).drop("conv_id"), "node")
    return linked.select(
        "conv_id", "turn", "role", "text", "position", "parent", "quote_level"
    )


def build_reply_chains(
    linked: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Split the reply trees from `link_replies` into linear reply chains and render them.

    The first reply to a message continues its chain. Each later reply starts a new ``branch``, which
    is identified by that reply's position and begins with its parent message. Each chain yields one
    row per ``part`` of up to ``messages_per_part`` messages, holding the ``messages`` (turn, role,
    content) and their rendered ``text``. ``template`` is a format string that takes a role and the
    content. A null role is rendered as the user role.
    """
    linked = checkpoint_to_parquet(
        linked.withColumn("node", monotonically_increasing_id())
    )
    return _render_chains(
        linked, _build_chain_steps(linked, messages_per_part), template
    )


def _parse_messages(
    messages: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Strip quotes from each row, and add a unique ``node`` id and the hashes of its unquoted and quoted passages."""
    columns_by_alias = {
        "conv_id": col(conv_id),
        "turn": col(turn),
        "role": col(role),
        "text": sanitize_text(text),
    }
    df = messages.select(
        *(column.alias(name) for name, column in columns_by_alias.items())
    )
    df = with_computed_columns(
        df.withColumn("digest", xxhash64("text")),
        col("text"),
        _PARSED_SCHEMA,
        _parse_texts,
    )
    return checkpoint_to_parquet(df.withColumn("node", monotonically_increasing_id()))


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages to one ``node`` each, and return each node's position and parent."""
    deduplicated = parsed.groupBy("conv_id", "turn", "role", "digest").agg(
        F.min("node").alias("node")
    )
    positions = with_row_number(
        deduplicated, ["conv_id"], [asc_nulls_last("turn"), "role", "digest"]
    )
    positions = checkpoint_to_parquet(positions.select("node", "conv_id", "position"))
    numbered = parsed.drop("conv_id").join(positions, "node")

    passages = numbered.select("conv_id", explode("own").alias("passage"), "position")
    first_occurrences = passages.groupBy("conv_id", "passage").agg(
        F.min("position").alias("parent")
    )
    quotes = numbered.select("node", "conv_id", "position", inline("quotes"))
    parents = (
        join_group_aggregates(quotes, first_occurrences, ["conv_id", "passage"])
        .filter("parent < position")
        .groupBy("node", "level", "parent")
        .agg(F.sum("words").alias("words"))
        .groupBy("node")
        .agg(expr("max(struct(-level AS nearness, words, parent)) AS best"))
    )
    return positions.join(parents, "node", "left").selectExpr(
        *positions.columns,
        "coalesce(best.parent, nullif(position - 1, 0)) AS parent",
        "-best.nearness AS quote_level",
    )


def _build_chain_steps(links: DataFrame, messages_per_part: int) -> DataFrame:
    """Assign each ``node`` a position in its own chain and at the start of every branch that replies to it."""
    nodes = links.select("conv_id", "position", "parent", "node")
    branched = nodes.join(
        checkpoint_to_parquet(_assign_branches(nodes)), "node", "left"
    ).fillna({"branch": 1})
    branch_points = branched.filter("branch = position AND branch > 1").selectExpr(
        "conv_id", "branch", "parent AS position"
    )
    branch_parents = join_null_safe(branch_points, nodes, ["conv_id", "position"])
    steps = branched.unionByName(branch_parents).selectExpr(
        "node", "conv_id", "branch", "position AS message"
    )
    steps = with_row_number(steps, ["conv_id", "branch"], ["message"])
    return steps.selectExpr(
        "node", "branch", f"(position - 1) DIV {messages_per_part} AS part", "position"
    )


def _render_chains(messages: DataFrame, steps: DataFrame, template: str) -> DataFrame:
    def render_message(message: Column) -> Column:
        return format_string(
            template, coalesce(message.role, lit(DEFAULT_ROLE)), message.content
        )

    sorted_messages = sort_array(
        collect_list(struct("position", "turn", "role", col("text").alias("content")))
    )
    return (
        messages.select("node", "conv_id", "turn", "role", "text")
        .join(checkpoint_to_parquet(steps), "node")
        .groupBy("conv_id", "branch", "part")
        .agg(
            transform(
                sorted_messages, lambda message: message.dropFields("position")
            ).alias("messages")
        )
        .withColumn("text", array_join(transform("messages", render_message), ""))
    )


def _assign_branches(nodes: DataFrame) -> DataFrame:
    """Return the branch of each message, skipping conversations that form a single chain."""
    nodes = checkpoint_to_parquet(
        semi_join(
            nodes, nodes.filter("parent != position - 1").select("conv_id").distinct()
        )
    )
    first_replies = nodes.groupBy("conv_id", "parent").agg(
        min_by("node", "position").alias("dst")
    )
    edges = join_null_safe(
        nodes,
        first_replies.withColumnRenamed("parent", "position"),
        ["conv_id", "position"],
    )
    components = with_connected_component(
        nodes, "node", edges.selectExpr("node AS src", "dst")
    )
    branch_ids = components.groupBy("component").agg(F.min("position").alias("branch"))
    return join_group_aggregates(components, branch_ids, ["component"]).select(
        "node", "branch"
    )


def split_quotes(text: str) -> list[tuple[int, str]]:
    """Split a text into (quote level, block) pairs, removing quote prefixes and attribution lines."""
    lines, in_code = [], False
    for line in text.split("\n"):
        prefix = "" if in_code else _QUOTE_PREFIX_PATTERN.match(line)[0]
        in_code ^= bool(_CODE_FENCE_PATTERN.match(line))
        lines.append((prefix.count(">"), line[len(prefix) :]))
    blocks = [
        (level, "\n".join(line for _, line in block))
        for level, block in groupby(lines, lambda line: line[0])
    ]
    for index, ((level, block), (next_level, _)) in enumerate(zip(blocks, blocks[1:])):
        preceding_text, _, last_line = block.rstrip().rpartition("\n")
        if next_level > level and _ATTRIBUTION_PATTERN.search(last_line):
            blocks[index] = level, preceding_text
    return blocks


def _hash_passages(block: str) -> Iterator[tuple[int, int]]:
    """Yield the hash and word count of each sentence and each line."""
    block = block.casefold()
    for passage in {*_SENTENCE_END_PATTERN.split(block), *block.split("\n")}:
        if words := _WORD_PATTERN.findall(passage):
            yield xxhash.xxh3_64_intdigest(" ".join(words).encode()) >> 1, len(words)


def _parse_texts(texts: pa.Array) -> dict[str, pa.Array]:
    bodies, unquoted_hashes, quotes = [], [], []
    for text in texts.to_pylist():
        blocks = split_quotes(text)
        body = "\n".join(block for level, block in blocks if not level)
        passages = {
            (level, *passage)
            for level, block in blocks
            for passage in _hash_passages(block)
        }
        bodies.append(body.strip() if len(blocks) > 1 else body)
        unquoted_hashes.append([passage for level, passage, _ in passages if not level])
        quotes.append([quote for quote in passages if quote[0]])
    return {
        "text": pa.array(bodies, pa.string()),
        "own": pa.array(unquoted_hashes, pa.list_(pa.int64())),
        "quotes": pa.array(quotes, pa.list_(_QUOTE_TYPE)),
    }
