"""The messages in this file are synthetic test data."""

import pyarrow.parquet as pq

from hazeline.llm import chat, jobs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    with_conflicting_columns,
)

THREAD = [
    ("ann", "Shall we meet on Friday? I could bring\nthe maps."),
    (
        "bob",
        "On Monday, Ann wrote:\n\n> Shall we meet\n> on Friday?\n\nFriday suits me.",
    ),
    ("cem", "Which maps?\r\n> i could bring the MAPS\r"),
    (
        "ann",
        "> Ann wrote:\n>> Shall we meet on Friday? I could bring the maps.\n> Friday suits me.\nThen at noon.",
    ),
    ("bob", "Try this:\n```\n>>> Which maps?\n```"),
    (
        "dua",
        "> > Which maps?\n> A message that was lost.\nThe old ones.\n> Nobody said this.\nSurely.",
    ),
]


def messages(spark, rows):
    return spark.createDataFrame(rows, jobs.CONVERSATIONS.schema)


def test_replies_link_to_quoted_message_at_shallowest_quote_level(spark):
    rows = [(1, turn, *message) for turn, message in enumerate(THREAD)] + [
        (2, 0, "eve", "> Friday suits me.\nHello")
    ]
    linked_df = chat.link_replies(with_conflicting_columns(messages(spark, rows)))
    assert to_sorted_tuples(
        linked_df.select(
            "conv_id", "position", "parent", "quote_level", "text"
        ).collect()
    ) == [
        (1, 1, None, None, THREAD[0][1]),
        (1, 2, 1, 1, "Friday suits me."),
        (1, 3, 1, 1, "Which maps?"),
        (1, 4, 2, 1, "Then at noon."),
        (1, 5, 4, None, THREAD[4][1]),
        (1, 6, 3, 2, "The old ones.\nSurely."),
        (2, 1, None, None, "Hello"),
    ]
    chains = chat.build_reply_chains(
        linked_df, "%s: %s|", messages_per_part=3
    ).collect()
    assert to_sorted_tuples(
        (*row[:3], [message.turn for message in row.messages]) for row in chains
    ) == [
        (1, 1, 0, [0, 1, 3]),
        (1, 1, 1, [4]),
        (1, 3, 0, [0, 2, 5]),
        (2, 1, 0, [0]),
    ]
    assert "eve: Hello|" in [row.text for row in chains]
    renamed_df = messages(spark, rows).withColumnRenamed("text", "node")
    assert sorted(
        chat.build_transcripts(
            renamed_df, "%s: %s|", messages_per_part=3, text="node"
        ).collect()
    ) == sorted(chains)


def test_job_renders_turns_in_order_without_quotes(spark, corpus_dir):
    expected = {}
    for row in (
        pq.read_table(f"{corpus_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[row["conv_id"]] = expected.get(
            row["conv_id"], ""
        ) + chat.CHAT_TEMPLATE % (row["role"], row["text"])
    assert to_sorted_tuples(
        jobs.chat_transcripts(spark, corpus_dir).select("conv_id", "text").collect()
    ) == to_sorted_tuples(expected.items())


def test_skewed_conversation_is_split_into_bounded_parts(spark):
    rows = [
        (1, turn, "user", f"> Note {max(turn - 2, 0)}.\nNote {turn}. Thanks!")
        for turn in range(2000)
    ]
    chains = (
        chat.build_transcripts(messages(spark, rows))
        .orderBy("branch", "part")
        .collect()
    )
    assert max(len(row.messages) for row in chains) == chat.MESSAGES_PER_PART
    assert [message.turn for row in chains for message in row.messages] == [
        0,
        *range(1, 2000, 2),
        *range(0, 2000, 2),
    ]


def test_edge_case_rows_are_ordered_deterministically(spark):
    rows = [(None, turn, None, text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(5, None, "a", "last"), (5, 1, "b", "tied"), (5, 2, "a", "> tied")] + [
        (5, 1, "a", "tied")
    ] * 2
    chains_df = chat.build_transcripts(messages(spark, rows), "%s:%s;")
    null_id_transcript = "".join(f"user:{text or ''};" for text in EDGE_CASE_TEXTS)
    expected = [
        (None, null_id_transcript),
        (5, "a:tied;b:tied;"),
        (5, "a:tied;a:;a:last;"),
    ]
    assert to_sorted_tuples(
        chains_df.select("conv_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert chat.build_reply_chains(chat.link_replies(messages(spark, []))).count() == 0
    assert chat.build_transcripts(messages(spark, [])).count() == 0
