import hashlib
import random
import re

from fieldreach.llm import queries
from fieldreach.llm.mentions import IDENTIFIER
from fieldreach.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_sorted_tuples

# All addresses and numbers below are synthetic test data.


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_redact(text, spans):
    segments, position = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if start >= position:
            segments += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return text and "".join(segments) + text[position:]


def test_known_pii_formats_match_reference_regexes_and_are_redacted(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.cc",
        "x_y",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3.4",
        "é😀",
        "\n",
        "(",
    ]
    fragments += ["4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-0000"]
    texts = [
        *EDGE_CASE_TEXTS[:9],
        *("".join(rng.choices(fragments, k=12)) for _ in range(1500)),
    ]
    df = with_clashing_columns(
        documents(spark, [(n % 700 or None, text) for n, text in enumerate(texts)] * 2)
    )
    seeds_only_config = BootstrapConfig(max_passes=0)

    actual = find_personal_data(df, seeds_only_config).select("text", "spans").collect()
    assert len(actual) == 2 * len(texts)
    spans_by_text = {text: [span[:3] for span in spans] for text, spans in actual}
    seeds = {
        text[start:end]
        for text in texts
        for _, start, end in find_reference_spans(text)
    }
    for text, spans in actual:
        assert [
            span[:3] for span in spans if span.kind != IDENTIFIER
        ] == find_reference_spans(text)
        assert all(text[span.start : span.end] in seeds for span in spans)
    assert {span.kind for _, spans in actual for span in spans} >= set(
        REFERENCE_PATTERNS
    )

    redacted_df = redact(df.withColumn("original", df.text), seeds_only_config)
    assert redacted_df.columns == [*df.columns, "original"]
    for original, text, extra in redacted_df.select(
        "original", "text", "spans"
    ).collect():
        assert (text, extra) == (
            reference_redact(original, spans_by_text[original]),
            "extra",
        )


def test_redact_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "x" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1, " * 10_000,
    ]
    redacted = [
        text
        for _, text in collect_sorted_tuples(
            redact(documents(spark, enumerate(texts))), "doc_id", "text"
        )
    ]
    assert redacted == [*texts[:2], "[EMAIL]", "é [IP], " * 10_000]


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns_from_seeds(spark):
    texts = [f"Please write to user{n}@example.org today" for n in range(150)]
    texts += [
        f"so WRITE  TO handle_{n}x soon, or ping handle_{n}x later" for n in range(25)
    ]
    texts += ["just ping far_away_9 instead", "met far_away_9 once", "badge K-900-11"]
    non_pii_texts = [f"see page A{n}-2024 here" for n in range(40)] + [
        "write to them",
        "the model X200-b7 costs 12",
    ]
    texts += [
        "see page 10.0.0.1 here",
        *["the model a@example.org"] * 200,
        *non_pii_texts,
    ]
    config = BootstrapConfig(min_confidence=0.5, seeds=("K-900-11",))
    actual = (
        find_personal_data(documents(spark, enumerate(texts)), config)
        .select("text", "spans")
        .collect()
    )
    identifiers = [
        text[span.start : span.end]
        for text, spans in actual
        for span in spans
        if span.kind == IDENTIFIER
    ]
    assert sorted(identifiers) == sorted(
        [f"handle_{n}x" for n in range(25)] * 2 + ["far_away_9"] * 2 + ["K-900-11"]
    )


def test_empty_input_returns_no_rows(spark):
    assert redact(documents(spark, [])).collect() == []


def test_query_hashes_spans_of_every_document_without_python_udfs(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = queries.personal_data_spans(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == sorted(
        build_expected_row(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
