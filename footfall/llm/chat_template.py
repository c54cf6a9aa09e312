"""Chat template that delimits turns and escapes their text to prevent delimiter injection.

A control string in the text is escaped by inserting a backslash after its first character. If it
already has backslashes there, one more is added, so escaping is reversible. Other text is unchanged.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

BEGIN, END = "<s>", "</s>"
# Opening and closing delimiters per role. Custom roles are written by name inside [ROLE] tags.
_ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", END),
}
_ROLE = "[ROLE]"
_AFTER_ROLE = "[/ROLE]"
_AFTER_TURN = "[/TURN]"

CONTROL_STRINGS = (
    BEGIN,
    *sum(_ROLE_DELIMITERS.values(), ()),
    _ROLE,
    _AFTER_ROLE,
    _AFTER_TURN,
)


def _compile_escape_pattern(escape_regex: str) -> re.Pattern:
    alternatives = (
        rf"{re.escape(c[0])}{escape_regex}(?=\\*{re.escape(c[1:])})"
        for c in CONTROL_STRINGS
    )
    return re.compile("|".join(alternatives))


_TO_ESCAPE = _compile_escape_pattern("")
_TO_UNESCAPE = _compile_escape_pattern(r"\\")
_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _TO_UNESCAPE.sub(lambda match: match[0][0], text)


def render_turn(turn: Turn) -> tuple[str, str, str]:
    """Return the turn's opening delimiter, escaped text and closing delimiter."""
    custom_delimiters = (f"{_ROLE}{escape(turn.role)}{_AFTER_ROLE}", _AFTER_TURN)
    opening, closing = _ROLE_DELIMITERS.get(turn.role, custom_delimiters)
    return opening, escape(turn.text), closing


def parse_turns(rendered: str) -> Iterator[Turn]:
    """Parse rendered chat text back into turns."""
    custom_role = ""
    for delimiter, next_delimiter in pairwise(_CONTROL_PATTERN.finditer(rendered)):
        content = unescape(rendered[delimiter.end() : next_delimiter.start()])
        if delimiter[0] == _ROLE:
            custom_role = content
        elif delimiter[0] == _AFTER_ROLE:
            yield Turn(custom_role, content)
        elif delimiter[0] in _ROLE_BY_OPENING_DELIMITER:
            yield Turn(_ROLE_BY_OPENING_DELIMITER[delimiter[0]], content)
