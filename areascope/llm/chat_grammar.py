"""Render and parse the chat template, defined by this unambiguous grammar:

    chat = { turn }
    turn = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Rendered roles and texts never contain control tokens, and roles never contain newlines. In both, `&lt;`, `&#10;`
and `&amp;` encode `<`, a newline and `&`. Turns are self-delimiting, so turns that round-trip individually also
round-trip when concatenated.
"""

import re
from collections.abc import Iterator

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ENTITIES = {"&lt;": "<", "&#10;": "\n", "&amp;": "&"}
_ENTITY = re.compile("|".join(_ENTITIES))
_CONTROL_TOKEN = re.compile(f"{re.escape(TURN_START)}|{re.escape(TURN_END)}")


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the chat template."""


def parse_chat(chat: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped (role, text) of each turn, parsing left to right without backtracking."""
    position = 0
    while position < len(chat):
        if not chat.startswith(TURN_START, position):
            raise ChatSyntaxError(f"No turn starts at {position}.")
        token_match = _CONTROL_TOKEN.search(chat, position + len(TURN_START))
        if not token_match or not chat.startswith(f"{TURN_END}\n", token_match.start()):
            raise ChatSyntaxError(f"The turn at {position} does not end.")
        role, newline, text = chat[
            position + len(TURN_START) : token_match.start()
        ].partition("\n")
        if not newline:
            raise ChatSyntaxError(f"The turn at {position} has no line for its role.")
        yield unescape(role), unescape(text)
        position = token_match.end() + 1


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as (header, body, footer), using the lowest level of escaping that round-trips."""
    for escape in (
        _no_escape,
        _escape_control_tokens,
        _escape_entities_and_control_tokens,
    ):
        header = TURN_START + escape(role).replace("\n", "&#10;") + "\n"
        rendered = header, escape(text), f"{TURN_END}\n"
        if _round_trips("".join(rendered), role, text):
            return rendered
    raise ChatSyntaxError("No escaping makes this turn read back.")


def unescape(content: str) -> str:
    """Decode the entities in a rendered role or text."""
    return _ENTITY.sub(lambda match: _ENTITIES[match[0]], content)


def _round_trips(rendered: str, role: str, text: str) -> bool:
    try:
        return list(parse_chat(rendered)) == [(role, text)]
    except ChatSyntaxError:
        return False


def _no_escape(content: str) -> str:
    return content


def _escape_control_tokens(content: str) -> str:
    return _CONTROL_TOKEN.sub(lambda match: "&lt;" + match[0][1:], content)


def _escape_entities_and_control_tokens(content: str) -> str:
    return _escape_control_tokens(
        _ENTITY.sub(lambda match: "&amp;" + match[0][1:], content)
    )
