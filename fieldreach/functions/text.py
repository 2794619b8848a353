"""Column expressions for manually entered text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces. Never returns null."""
    return text.isNull() | (F.trim(text) == "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``o'vel ÉNA-ria`` becomes ``O'Vel Éna-Ria``.

    ``initcap`` is unsuitable because it only treats spaces as word boundaries.
    """

    def capitalize(segment: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(segment, 1, 1)), F.lower(F.substr(segment, F.lit(2)))
        )
        return F.when(segment.rlike(r"\A\p{L}"), word).otherwise(segment)

    segments = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(segments, capitalize), "")
