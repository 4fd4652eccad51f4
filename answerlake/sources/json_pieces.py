"""Split a JSON array that is too large for one value into smaller arrays at record boundaries."""

import json
import re
from collections.abc import Iterator
from typing import TextIO

_WHITESPACE = re.compile(r"[ \t\n\r]*")
# A parse error this close to the end of the buffer may just be a truncated token or escape.
_MAX_TOKEN_LENGTH = 16


def iter_raw_records(stream: TextIO, read_size: int) -> Iterator[str]:
    """Yield each record's raw JSON; raise ``ValueError`` unless the input is an array of objects.

    Memory usage is bounded by ``read_size`` and the size of the largest record.
    """
    reader = _JsonStreamReader(stream, read_size)
    reader.take("[")
    if reader.peek() != "]":
        yield reader.record()
        while reader.peek() == ",":
            reader.take(",")
            yield reader.record()
    reader.take("]")
    if reader.peek():
        raise ValueError("text follows the array")


def pieces(records: Iterator[str], target_size: int) -> Iterator[tuple[int, str]]:
    """Batch records into JSON arrays of about ``target_size``, each with its first record's index.

    Empty input yields a single empty array.
    """
    offset, batch, size = 0, [], 0
    for record in records:
        if size >= target_size:
            yield offset, f"[{','.join(batch)}]"
            offset, batch, size = offset + len(batch), [], 0
        batch.append(record)
        size += len(record)
    yield offset, f"[{','.join(batch)}]"


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _JsonStreamReader:
    def __init__(self, stream: TextIO, read_size: int):
        self._stream = stream
        self._read_size = read_size
        self._buffer = ""
        self._at = 0
        self._decoder = json.JSONDecoder(
            parse_float=str, parse_int=str, parse_constant=_reject_json_constant
        )

    def peek(self) -> str:
        """Skip whitespace and return the next character, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE.match(self._buffer, self._at).end()
            if self._at < len(self._buffer) or not self._read_more():
                return self._buffer[self._at : self._at + 1]

    def take(self, expected: str) -> None:
        if self.peek() != expected:
            raise ValueError(f"expected {expected}")
        self._at += 1

    def record(self) -> str:
        if self.peek() != "{":
            raise ValueError("expected an object")
        while True:
            try:
                start, (_, self._at) = self._at, self._decoder.raw_decode(
                    self._buffer, self._at
                )
                return self._buffer[start : self._at]
            except json.JSONDecodeError as error:
                is_near_end = error.pos >= len(self._buffer) - _MAX_TOKEN_LENGTH
                if not (
                    (is_near_end or error.msg.startswith("Unterminated"))
                    and self._read_more()
                ):
                    raise

    def _read_more(self) -> bool:
        # Doubling the buffer keeps the total cost of re-parsing a long record linear in its size.
        chunk = self._stream.read(max(self._read_size, len(self._buffer) - self._at))
        self._buffer, self._at = self._buffer[self._at :] + chunk, 0
        return bool(chunk)
