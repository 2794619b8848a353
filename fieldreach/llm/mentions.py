"""Where texts hold personal data of a known form, or something else that looks like an identifier.

Everything here is built-in functions. The patterns never give back what a repetition has taken and start only where
a match can start, so they run in linear time and constant stack on a text of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.llm.corpus import document_key, sanitize_text

# The kind of a mention that has none of the known forms.
IDENTIFIER = "identifier"

_CONTEXT_CHARS = 48
_IP_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class _Recognizer:
    """A kind of mention: its leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


_KNOWN_RECOGNIZERS = (
    _Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(
            rf"^{_IP_OCTET_PATTERN}(?:\.{_IP_OCTET_PATTERN}){{3}}$"
        ),
    ),
    _Recognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    _Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)
# Six or more letters, digits and joining signs in a row, with a digit or an at sign among them.
_IDENTIFIER_RECOGNIZER = _Recognizer(
    IDENTIFIER,
    r"(?<![\p{L}0-9_@./+-])(?=[\p{L}_./+-]*+[0-9@])[\p{L}0-9_@./+-]{5,}[\p{L}0-9]",
)
_RECOGNIZERS = (*_KNOWN_RECOGNIZERS, _IDENTIFIER_RECOGNIZER)

KNOWN_KINDS = tuple(form.kind for form in _KNOWN_RECOGNIZERS)


def find_mentions(documents: DataFrame) -> DataFrame:
    """A row per mention in each distinct ``document``: ``kind``, ``value``, and the text ``before`` and ``after`` it.

    ``start`` and ``end`` count code points, ``byte_start`` and ``byte_end`` UTF-8 bytes; ends are exclusive. Mentions
    of different known kinds may overlap. An identifier that overlaps one of them is left out.
    """
    so_far = Window.partitionBy("document", "kind").orderBy("number")
    is_valid = F.coalesce(
        *(
            F.when(F.col("kind") == form.kind, form.is_valid(F.col("value")))
            for form in _RECOGNIZERS
        )
    )
    placed = (
        _extract_matches(documents)
        .distinct()
        .repartition("document")
        .withColumns(
            {
                "end": F.sum("chars").over(so_far),
                "byte_end": F.sum("bytes").over(so_far),
            }
        )
        .filter(is_valid)
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("byte_start", F.col("byte_end") - F.octet_length("value"))
    )

    is_known = F.col("kind") != IDENTIFIER
    document = Window.partitionBy("document")
    known_until = F.max(F.when(is_known, F.col("end"))).over(document.orderBy("start"))
    next_known = F.min(F.when(is_known, F.col("start"))).over(
        document.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (known_until > F.col("start")) | (next_known < F.col("end")), F.lit(False)
    )
    return (
        placed.withColumn("overlaps", overlaps)
        .filter(is_known | ~F.col("overlaps"))
        .select(
            "document",
            "kind",
            "value",
            "before",
            "after",
            "start",
            "end",
            "byte_start",
            "byte_end",
        )
    )


def _extract_matches(documents: DataFrame) -> DataFrame:
    """Every match of every form by its ``number``, with the ``chars`` and ``bytes`` since the end of the one before."""

    def matches_of(form: _Recognizer) -> Column:
        values = F.regexp_extract_all("text", F.lit(form.pattern), 0)
        gaps = F.when(F.size(values) > 0, F.split("text", form.pattern))
        return F.struct(
            F.lit(form.kind).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )

    next_gaps = F.slice("gaps", 2, F.size("values")).alias("next_gap")
    own_gaps = F.slice("gaps", 1, F.size("values")).alias("gap")
    in_context = F.arrays_zip(own_gaps, F.col("values").alias("value"), next_gaps)
    gap = F.col("match.gap")
    value = F.col("match.value")
    return (
        documents.select(document_key(), sanitize_text().alias("text"))
        # No form matches without one of these.
        .filter(F.col("text").rlike("[0-9@]"))
        .select("document", F.inline(F.array(*map(matches_of, _RECOGNIZERS))))
        .select("document", "kind", F.posexplode(in_context).alias("number", "match"))
        .select(
            "document",
            "kind",
            "number",
            value.alias("value"),
            (F.length(gap) + F.length(value)).alias("chars"),
            (F.octet_length(gap) + F.octet_length(value)).alias("bytes"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left("match.next_gap", F.lit(_CONTEXT_CHARS)).alias("after"),
        )
    )
