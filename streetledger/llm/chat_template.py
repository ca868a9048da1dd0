"""Chat template that renders each turn as ``<turn>ROLE<text>TEXT</turn>``.

Roles and texts are escaped by doubling backslashes and inserting one after the ``<`` of every control marker, so
content cannot be mistaken for a marker. Unescaping drops each backslash and keeps the character that follows it.
"""

import re

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"

_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)


def escape(content: str) -> str:
    """Escape backslashes and control markers in ``content``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", content)


def unescape(escaped: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", escaped)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Format a turn as a (header, body, footer) tuple."""
    return f"{TURN_START}{escape(role)}{TEXT_START}", escape(text), TURN_END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted chat into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
