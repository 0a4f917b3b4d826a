"""Chat template with typed content parts, a visitor that flattens them, and a parser.

A turn consists of ``<|im_start|>role``, a newline, the content, ``<|im_end|>`` and another newline.
Attachments are rendered as numbered placeholders such as ``<|image_0|>``. Every special token
starts with ``<|``, so text is escaped by inserting a backslash between those two characters, in
addition to any backslashes already there.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, fields
from itertools import groupby
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from tabloom.errors import InputError

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


@dataclass(frozen=True)
class ChatSettings:
    """Settings for attachment token counts, loss masking and the maximum turns per record."""

    image_patch: int = 28
    max_image_side: int = 1344
    audio_tokens_per_second: int = 25
    page_tokens: int = 256
    loss_roles: frozenset[str] = frozenset({"assistant"})
    loss_on_turn_end: bool = False
    record_turns: int = 256


@dataclass(frozen=True)
class Text:
    """Plain text."""

    text: str | None

    def accept(self, visitor: ConversationFlattener) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: ConversationFlattener) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment with its duration."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: ConversationFlattener) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment with its page count."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: ConversationFlattener) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


class Attachment(NamedTuple):
    """Metadata for the placeholder at `offset` in the text, including its expanded token count."""

    kind: str
    uri: str | None
    offset: int
    tokens: int


@dataclass
class ConversationFlattener:
    """Content part visitor that accumulates text, loss spans, attachments and the token count."""

    settings: ChatSettings
    count_tokens: Callable[[str], int]
    turns: int = 0
    tokens: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    _pieces: list[str] = field(default_factory=list)
    _length: int = 0
    _is_learnt: bool = False

    @property
    def text(self) -> str:
        """The formatted text of all turns added so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append a turn, percent-encoding the role to escape special tokens and newlines."""
        self.turns += 1
        self._is_learnt = role in self.settings.loss_roles
        header = f"{quote(role, safe='')}\n"
        self._write(TURN_START + header, 1 + self.count_tokens(header))
        for part in parts:
            part.accept(self)
        self._write(TURN_END, 1, self._is_learnt and self.settings.loss_on_turn_end)
        self._write("\n", 1)

    def visit_text(self, part: Text) -> None:
        """Append the escaped text."""
        escaped = escape(part.text or "")
        self._write(escaped, self.count_tokens(escaped), self._is_learnt)

    def visit_image(self, part: Image) -> None:
        """Attach an image, counting one token per patch after downscaling to fit `max_image_side`.

        Unknown dimensions default to `max_image_side`.
        """
        max_side = self.settings.max_image_side
        sides = [
            _positive_or_default(side, max_side) for side in (part.width, part.height)
        ]
        divisor = self.settings.image_patch * max(max_side, *sides)
        self._attach(
            "image",
            part.uri,
            math.prod(-(-side * max_side // divisor) for side in sides),
        )

    def visit_audio(self, part: Audio) -> None:
        """Attach audio, counting tokens by duration (one second if unknown)."""
        n_tokens = (
            _positive_or_default(part.seconds, 1)
            * self.settings.audio_tokens_per_second
        )
        self._attach("audio", part.uri, math.ceil(n_tokens))

    def visit_document(self, part: Document) -> None:
        """Attach a document, counting tokens by page count (one page if unknown)."""
        self._attach(
            "document",
            part.uri,
            _positive_or_default(part.pages, 1) * self.settings.page_tokens,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        placeholder = f"<|{kind}_{len(self.attachments)}|>"
        self.attachments.append(Attachment(kind, uri, self._length, n_tokens))
        self._write(placeholder, n_tokens)

    def _write(self, text: str, n_tokens: int, include_in_loss: bool = False) -> None:
        if include_in_loss and text:
            self.loss_spans.append((self._length, self._length + len(text)))
        self._pieces.append(text)
        self._length += len(text)
        self.tokens += n_tokens


def parse_parts(entries: Iterable[Mapping[str, Any] | None] | None) -> list[Part]:
    """Parse entries into typed parts, skipping null entries. A null ``kind`` defaults to text.

    Adjacent text parts are concatenated so that a special token split across them is still escaped.
    """
    parts: list[Part] = []
    for kind, group in groupby(
        filter(None, entries or ()), lambda entry: entry["kind"] or "text"
    ):
        if kind not in _PART_TYPES:
            raise InputError(
                f"A part is of the kind {kind!r}, not one of {list(_PART_TYPES)}."
            )
        if kind == "text":
            parts.append(Text("".join(entry.get("text") or "" for entry in group)))
        else:
            field_names = [part_field.name for part_field in fields(_PART_TYPES[kind])]
            parts.extend(
                _PART_TYPES[kind](*map(entry.get, field_names)) for entry in group
            )
    return parts


def escape(text: str) -> str:
    """Escape special-token prefixes in the text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, unescaped content) pairs."""
    return [
        (unquote(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


def _positive_or_default(value: float | None, default: int) -> float:
    return value if value is not None and 0 < value < 2**31 else default
