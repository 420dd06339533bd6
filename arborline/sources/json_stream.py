"""Stream the elements of an array from a JSON file that is too large to fit in memory."""

import json
import re
from collections.abc import Iterator
from typing import TextIO

CHUNK_CHARS = 1 << 20
# A value that ends, or fails to parse, this close to the end of the buffer may be truncated.
_LOOKAHEAD_CHARS = 16
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


class _JsonCursor:
    def __init__(self, file: TextIO) -> None:
        self._file, self._text, self._at = file, "", 0
        self._decode = json.JSONDecoder().raw_decode

    def _read_on(self) -> bool:
        chunk = self._file.read(max(CHUNK_CHARS, len(self._text) - self._at))
        if chunk:
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at EOF."""
        while True:
            self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def skip(self, token: str) -> None:
        if self.peek() != token:
            raise ValueError(f"expected {token or 'the end'}")
        self._at += 1

    def value(self) -> str:
        self.peek()
        while True:
            try:
                _, end = self._decode(self._text, self._at)
            except json.JSONDecodeError as error:
                may_be_truncated = error.pos > len(
                    self._text
                ) - _LOOKAHEAD_CHARS or error.msg.startswith("Unterminated")
                if not (may_be_truncated and self._read_on()):
                    raise
            else:
                if end <= len(self._text) - _LOOKAHEAD_CHARS or not self._read_on():
                    start, self._at = self._at, end
                    return self._text[start:end]

    def items(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield before each item of an array or object so that the caller can consume it."""
        self.skip(open_token)
        if self.peek() != close_token:
            yield
            while self.peek() == ",":
                self.skip(",")
                yield
        self.skip(close_token)


def iter_array_elements(file: TextIO, name: str) -> Iterator[str]:
    """Yield the raw JSON of each element of the array at top-level key ``name``. Invalid JSON raises ``ValueError``."""
    cursor = _JsonCursor(file)
    for _ in cursor.items("{", "}"):
        is_target_key = json.loads(cursor.value()) == name
        cursor.skip(":")
        if is_target_key:
            yield from (cursor.value() for _ in cursor.items("[", "]"))
        else:
            cursor.value()
    cursor.skip("")
