"""The chat template and a visitor that renders a message's typed content parts with it.

A turn is rendered as ``<turn>role<content>...</turn>`` plus a newline. Text is inlined, and each
attachment becomes ``<image>``, ``<audio>`` or ``<document>``. Literal markers in a text or role are
escaped by inserting a backslash after the ``<``, even if backslashes are already present. Escaping
is reversible and leaves all other text unchanged.
"""

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PART_SCHEMA = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"

_MARKER_REST = r"(?=\\*(?:/?turn|content|image|audio|document)>)"
_TO_ESCAPE = re.compile(f"<{_MARKER_REST}")
_ESCAPED = re.compile(rf"<\\{_MARKER_REST}")
_OPEN = "<turn>"
_CONTENT = "<content>"
_CLOSE = "</turn>\n"
# Three markers plus the trailing newline.
_TOKENS_PER_TURN = 4


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield each turn's unescaped role and content, preserving attachment placeholders."""
    for turn in formatted.split(_CLOSE)[:-1]:
        role, content = turn.removeprefix(_OPEN).split(_CONTENT)
        yield unescape(role), unescape(content)


class AttachmentTokenConfig(NamedTuple):
    """Settings for how many tokens the model's encoders substitute for an attachment marker."""

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    # Fallback token count when an attachment's size is null, non-positive or implausibly large.
    unknown_size: int = 256


class Attachment(NamedTuple):
    """Attachment metadata; ``start`` is the offset of its marker in the formatted text."""

    start: int
    kind: str
    uri: str | None
    n_tokens: int


def _known(size: float | None) -> bool:
    return size is not None and 0 < size < 1 << 31


class TurnFlattener:
    """Visitor that renders a message's content parts, in order, as one turn.

    ``runs`` holds the text spans between attachments. Adjacent text parts are concatenated before
    escaping, so a marker split across parts is still escaped.
    """

    def __init__(
        self, role: str, parts: Iterable[dict | None], expansion: AttachmentTokenConfig
    ):
        self._expansion = expansion
        self._role = escape(role)
        self._pending = []
        self._pieces = [f"{_OPEN}{self._role}{_CONTENT}"]
        self._length = len(self._pieces[0])
        self.runs: list[tuple[int, int]] = []
        self.attachments: list[Attachment] = []
        for part in filter(None, parts):
            getattr(self, f"visit_{part.get('type')}", self.visit_other)(part)
        self._end_run(_CLOSE)
        self.text = "".join(self._pieces)

    def visit_text(self, part: dict) -> None:
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        dimensions = (part.get("width"), part.get("height"))
        n_tokens = None
        if all(map(_known, dimensions)):
            patches = math.prod(
                math.ceil(dim / self._expansion.patch_pixels) for dim in dimensions
            )
            n_tokens = min(patches, self._expansion.max_image_tokens)
        self._attach("image", part, n_tokens)

    def visit_audio(self, part: dict) -> None:
        seconds = part.get("seconds")
        rate = self._expansion.tokens_per_second
        self._attach(
            "audio", part, math.ceil(seconds * rate) if _known(seconds) else None
        )

    def visit_document(self, part: dict) -> None:
        pages = part.get("pages")
        rate = self._expansion.tokens_per_page
        self._attach("document", part, pages * rate if _known(pages) else None)

    def visit_other(self, part: dict) -> None:
        """Treat a part of null or unknown type as a document if it has a URI, otherwise as text."""
        (self.visit_document if part.get("uri") else self.visit_text)(part)

    @property
    def plain_texts(self) -> list[str]:
        """The strings to tokenize: the role and the text spans."""
        return [self._role, *(self.text[start:end] for start, end in self.runs)]

    @property
    def marker_tokens(self) -> int:
        """The token count of the template markers and expanded attachments."""
        return _TOKENS_PER_TURN + sum(
            attachment.n_tokens for attachment in self.attachments
        )

    def _attach(self, kind: str, part: dict, n_tokens: int | None) -> None:
        start = self._end_run(f"<{kind}>")
        n_tokens = n_tokens or self._expansion.unknown_size
        self.attachments.append(Attachment(start, kind, part.get("uri"), n_tokens))

    def _end_run(self, marker: str) -> int:
        """Flush the buffered text, append ``marker``, and return the marker's start offset."""
        escaped_text = escape("".join(self._pending))
        end = self._length + len(escaped_text)
        if escaped_text:
            self.runs.append((self._length, end))
        self._pieces += [escaped_text, marker]
        self._pending, self._length = [], end + len(marker)
        return end
