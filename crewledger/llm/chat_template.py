"""A chat template that delimits turns and round-trips losslessly for any text.

    <s>[SYS]be brief[/SYS][INST]hello[/INST][ANSWER]hi</s>[ROLE]tool[/ROLE]42[/TURN]

Control strings inside a text are escaped with a backslash after their first character, so a tokenizer treats them
as ordinary text. A string that already has backslashes there gets one more. All other text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

START = "<s>"

# Opening and closing control strings for each role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}

# For any other role, the role name is written between _ROLE and _END_OF_ROLE.
_ROLE = "[ROLE]"
_END_OF_ROLE = "[/ROLE]"
_END_OF_TURN = "[/TURN]"

CONTROL_STRINGS = (
    START,
    *(marker for pair in MARKERS.values() for marker in pair),
    _ROLE,
    _END_OF_ROLE,
    _END_OF_TURN,
)

_OPENERS = "|".join(
    re.escape(opener) for opener in (*(pair[0] for pair in MARKERS.values()), _ROLE)
)
_FIRST_CHARACTER = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=[<\[])({_FIRST_CHARACTER})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=[<\[])({_FIRST_CHARACTER})\\", "$1")


def render_turn(role: Column, text: Column) -> Column:
    opener = coalesce(
        _marker(role, 0), concat(lit(_ROLE), escape(role), lit(_END_OF_ROLE))
    )
    return concat(opener, escape(text), coalesce(_marker(role, 1), lit(_END_OF_TURN)))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""
    parts = split(formatted, f"(?={_OPENERS})")
    return transform(F.filter(parts, lambda part: part != START), _parse_turn)


def _marker(role: Column, index: int) -> Column:
    return coalesce(
        *[when(role == name, pair[index]) for name, pair in MARKERS.items()]
    )


def _parse_turn(part: Column) -> Column:
    def unwrap(opener: str, closer: str) -> Column:
        return substring(
            part, len(opener) + 1, length(part) - len(opener) - len(closer)
        )

    def make_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    cases = [
        when(part.startswith(pair[0]), make_turn(lit(name), unwrap(*pair)))
        for name, pair in MARKERS.items()
    ]
    role, text = (
        substring_index(unwrap(_ROLE, _END_OF_TURN), _END_OF_ROLE, side)
        for side in (1, -1)
    )
    return coalesce(*cases, make_turn(unescape(role), text))
