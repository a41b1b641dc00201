r"""Vectorized pre-tokenization for byte-level BPE.

Equivalent to matching ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Whether a word
starts at a byte depends only on the surrounding character classes, so boundaries are computed with array operations.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A guaranteed word boundary: a character whose lead byte rules out whitespace, followed by a space or line break.
_WORD_END = re.compile(rb"(?:[!-~]|[\xc3-\xe0\xe4-\xf4][\x80-\xbf]+)(?=[ \r\n])")


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, matching the tokenizers library's Unicode version."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), OTHER, np.uint8)
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, pattern, example in (
        (LETTER, r"\p{L}", "a"),
        (NUMBER, r"\p{N}", "1"),
        (SPACE, r"\p{White_Space}", "\n"),
    ):
        for character in regex.findall(pattern, all_chars):
            # Libraries disagree only on recently assigned characters.
            if (
                unicodedata.category(character) != "Cn"
                or len(pre_tokenize(example + character)) == 1
            ):
                char_classes[ord(character)] = char_class
    return char_classes


class WordSplitter:
    """Splits valid UTF-8 into words. Every occurrence of a ``reserved`` token becomes a separate word."""

    def __init__(self, kinds: np.ndarray, reserved: Iterable[bytes]) -> None:
        self.kinds = kinds
        self.reserved = sorted(reserved, key=len, reverse=True)

    def blocks(self, data: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
        """Yield consecutive byte ranges of ``data`` that can be split independently without changing the result.

        Each range ends at the first guaranteed word boundary after ``block_size`` bytes. At least one is always yielded.
        """
        start = 0
        while stop := next(
            filter(
                partial(self._is_unreserved, data),
                _iter_word_ends(data, start + block_size),
            ),
            None,
        ):
            yield start, stop
            start = stop
        yield start, len(data)

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each word in ``data``, followed by the end offset of the last word."""
        raw = data.tobytes() + bytes(4)
        padded = np.frombuffer(raw, np.uint8)
        reserved_spans = self._reserved_spans(raw, text_offsets)
        is_boundary = np.zeros(len(padded), bool)
        is_boundary[text_offsets] = is_boundary[
            np.array(reserved_spans, int).ravel()
        ] = True

        char_classes = self._byte_kinds(raw)
        is_word_start = is_boundary.copy()
        is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            padded[:-1] != ord(" ")
        )
        # Split the last whitespace character before a word from any preceding whitespace.
        is_last_space = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:]
        )
        is_word_start[:-1] |= is_last_space & (padded[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_space & (padded[:-1] >= 0x80))
        is_word_start[
            multibyte_ends - np.where(padded[multibyte_ends - 1] >= 0xC0, 1, 2)
        ] = True

        apostrophes = np.flatnonzero(is_word_start & (padded == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + offset] == byte) & ~is_boundary[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, stop in reserved_spans:
            is_word_start[start + 1 : stop] = False
        return np.flatnonzero(is_word_start[: len(data) + 1])

    def _byte_kinds(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(raw, np.uint8)
        char_classes = np.frombuffer(
            bytearray(raw).translate(self.kinds[:256].tobytes()), np.uint8
        )
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for width in (2, 3, 4):
            positions = lead_positions[widths == width]
            code_points = (data[positions] & (0x7F >> width)).astype(np.int64)
            for offset in range(1, width):
                code_points = code_points << 6 | data[positions + offset] & 0x3F
            multibyte_classes = self.kinds[code_points]
            for offset in range(width):
                char_classes[positions + offset] = multibyte_classes
        return char_classes

    def _is_unreserved(self, data: np.ndarray, offset: int) -> bool:
        windows = (
            (token, data[max(offset - len(token) + 1, 0) : offset + len(token) - 1])
            for token in self.reserved
        )
        return not any(token in window.tobytes() for token, window in windows)

    def _reserved_spans(
        self, raw: bytes, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not (present_tokens := [token for token in self.reserved if token in raw]):
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for start, stop in pairwise(text_offsets)
            for match in pattern.finditer(raw, start, stop)
        ]


def _iter_word_ends(data: np.ndarray, start: int) -> Iterator[int]:
    return (match.end() for match in _WORD_END.finditer(data.data, start))
