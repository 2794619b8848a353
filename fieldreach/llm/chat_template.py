"""A chat template that escapes message content to prevent marker injection.

    <s>[SYS]system text[/SYS][INST]user text[/INST]assistant text</s>[ROLE]any other role[/ROLE]its text</s>

If a message or role contains a marker, the marker's first character is escaped as an entity, ``&lt;`` or
``&lsqb;``. An ampersand becomes ``&amp;`` only where it could be mistaken for the start of an entity, so ordinary
text is unchanged and escaping is fully reversible.
"""

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSISTANT = "assistant"
BEGIN, END = "<s>", "</s>"

# Opening and closing markers for each standard role's turn, and for the name of a custom role.
_TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", END),
}
_ROLE_OPEN, _ROLE_CLOSE = "[ROLE]", "[/ROLE]"
_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}

MARKERS = (
    BEGIN,
    _ROLE_OPEN,
    _ROLE_CLOSE,
    *(marker for pair in _TURN_MARKERS.values() for marker in pair if marker),
)

_ENTITY_TO_CHAR = {entity: char for char, entity in _CHAR_TO_ENTITY.items()}
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
_CLOSING_MARKER_PATTERN = re.compile(
    "|".join(re.escape(suffix) for _, suffix in _TURN_MARKERS.values())
)


def format_turn(role: Column, text: Column) -> Column:
    """Format one turn from a non-null role and text. An assistant turn is its escaped text followed by ``END``."""
    prefix = F.concat(F.lit(_ROLE_OPEN), escape_markers(role), F.lit(_ROLE_CLOSE))
    suffix = F.lit(END)
    for name, (start, end) in _TURN_MARKERS.items():
        prefix = F.when(role == name, start).otherwise(prefix)
        suffix = F.when(role == name, end).otherwise(suffix)
    return F.concat(prefix, escape_markers(text), suffix)


def escape_markers(text: Column) -> Column:
    """Escape all template markers in the text."""

    def escape_char(acc: Column, char: str) -> Column:
        suffixes = [
            re.escape(reserved[1:])
            for reserved in (*_ENTITY_TO_CHAR, *MARKERS)
            if reserved[0] == char
        ]
        return F.regexp_replace(
            acc, f"{re.escape(char)}(?={'|'.join(suffixes)})", _CHAR_TO_ENTITY[char]
        )

    return reduce(escape_char, _CHAR_TO_ENTITY, text)


def unescape_markers(text: str) -> str:
    """Reverse ``escape_markers`` to restore the original text."""
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into unescaped ``(role, text)`` pairs, one per turn."""
    return [
        _parse_turn(turn)
        for turn in _CLOSING_MARKER_PATTERN.split(conversation.removeprefix(BEGIN))[:-1]
    ]


def _parse_turn(turn: str) -> tuple[str, str]:
    if turn.startswith(_ROLE_OPEN):
        role, _, text = turn.removeprefix(_ROLE_OPEN).partition(_ROLE_CLOSE)
        return unescape_markers(role), unescape_markers(text)
    role, prefix = next(
        (role, prefix)
        for role, (prefix, _) in _TURN_MARKERS.items()
        if turn.startswith(prefix)
    )
    return role, unescape_markers(turn.removeprefix(prefix))
