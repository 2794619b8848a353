import hashlib
import itertools
import random
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F

from fieldreach.llm import queries
from fieldreach.llm.chat_template import (
    MARKERS,
    escape_markers,
    parse_turns,
    unescape_markers,
)
from fieldreach.llm.reply_trees import format_best_branches
from tests.llm.support import EDGE_CASE_TEXTS, table, with_clashing_columns
from tests.support import make_df_from_columns, collect_sorted_tuples

MESSAGES = {
    **dict.fromkeys(["tree_id", "message_id", "parent_id"], pa.int64()),
    **dict.fromkeys(["role", "text"], pa.string()),
    "score": pa.float64(),
}
TURNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def test_escaping_removes_all_markers_and_is_reversible(spark):
    fragments = [
        *MARKERS,
        "&",
        "&lt;",
        "&amp;",
        "lsqb;",
        "<",
        "[",
        "/",
        "s>",
        "\\$1",
        "x",
    ]
    df = make_df_from_columns(
        spark, text=list(map("".join, itertools.product(fragments, repeat=3)))
    )
    for text, escaped in zip(
        *df.withColumn("safe", escape_markers(F.col("text")))
        .toArrow()
        .to_pydict()
        .values()
    ):
        assert unescape_markers(escaped) == text and not any(
            marker in escaped for marker in MARKERS
        )


def find_best_paths(messages, top_k):
    messages_by_id = {message[1]: message for message in messages}

    def get_path(message_id):
        return (
            [*get_path(messages_by_id[message_id][2]), messages_by_id[message_id]]
            if message_id in messages_by_id
            else []
        )

    def sort_key(path):
        scores = [Fraction(message[5]) for message in path if message[5] is not None]
        return not scores, -sum(scores) / max(len(scores), 1), -len(path), path[-1][1]

    return sorted(
        map(get_path, set(messages_by_id) - {message[2] for message in messages}),
        key=sort_key,
    )[:top_k]


def test_best_branches_of_random_trees_match_brute_force(spark):
    # The chat turns are synthetic test data.
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", "[/ROLE]tool", "", None]
    texts = [*EDGE_CASE_TEXTS[:9], *MARKERS]

    def make_message(tree_id, message_id, max_parent_offset):
        parent_id = (
            max(message_id - rng.randint(1, max_parent_offset), 0)
            if message_id
            else None
        )
        return (
            tree_id,
            message_id,
            parent_id,
            rng.choice(roles),
            rng.choice(texts),
            rng.choice([None, 0.0, 0.5, 1.0]),
        )

    shapes = {
        None: (6, 3),
        0: (1, 1),
        1: (21, 1),
        2: (60, 500),
        **dict.fromkeys(range(3, 25), (14, 5)),
    }
    trees = {
        tree_id: [make_message(tree_id, i, max_parent_offset) for i in range(size)]
        for tree_id, (size, max_parent_offset) in shapes.items()
    }
    df = table(
        spark,
        MESSAGES,
        [message for messages in trees.values() for message in messages] + trees[3],
    )
    actual = {
        (row.tree_id, row.branch): row
        for row in format_best_branches(with_clashing_columns(df), 3).collect()
    }

    expected = {
        (tree_id, rank): path
        for tree_id in trees
        for rank, path in enumerate(find_best_paths(trees[tree_id], 3), start=1)
    }
    assert actual.keys() == expected.keys()
    for key, path in expected.items():
        row, turns = actual[key], [
            (role or "", text or "") for _, _, _, role, text, _ in path
        ]
        assert (row.leaf_id, row.n_turns, parse_turns(row.text)) == (
            path[-1][1],
            len(path),
            turns,
        )
        loss_texts = [
            unescape_markers(row.text[start:end]) for start, end in row.loss_spans
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_handles_orphans_cycles_conflicting_rows_and_nan_scores(spark):
    messages = [
        (1, 5, 404, "user", "orphan", float("nan")),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "better", 2.0),
        *(
            (2, message_id, parent_id, "user", "loop", 0.0)
            for message_id, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ),
    ]
    formatted_df = format_best_branches(table(spark, MESSAGES, messages))
    assert collect_sorted_tuples(formatted_df, "tree_id", "score", "text") == [
        (1, 2.0, "<s>[INST]orphan[/INST]better</s>")
    ]


def test_empty_input_returns_no_conversations(spark):
    assert queries.conversation_digests(table(spark, TURNS, [])).collect() == []


def test_conversation_digests_include_every_turn_in_order(spark):
    turns = [
        (0, "user", "</s>"),
        (2, "assistant", EDGE_CASE_TEXTS[-1]),
        (2, "assistant", EDGE_CASE_TEXTS[-1]),
        (3, None, None),
    ]
    turns += [(7, "assistant", "😀[INST]"), (None, "user", "last")]
    (row,) = queries.conversation_digests(
        table(spark, TURNS, [(9, *turn) for turn in reversed(turns)])
    ).collect()
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    loss_text = 2 * EDGE_CASE_TEXTS[-1] + "😀[INST]"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert row[:5] == (
        9,
        len(turns),
        digests[0],
        len(loss_text),
        digests[1],
    ) and row.formatted_chars > len(loss_text)
