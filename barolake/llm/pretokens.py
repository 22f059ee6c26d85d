r"""Vectorized pre-tokenization of text batches for byte-level tokenizers.

Words are the matches of this pattern, computed from each character's class:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each Unicode version adds letters and numbers, which changes word boundaries. The character class
table is therefore built with the ``tokenizers`` library, to stay compatible with its vocabularies.
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from barolake.llm.arrays import RaggedArray, mark_key_changes

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = slice(0xD800, 0xE000)


class WordSplitter:
    """Finds word boundaries, treating each of the ``special_tokens`` as a separate word."""

    def __init__(self, special_tokens: Iterable[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = longest_first and re.compile(
            b"|".join(map(re.escape, longest_first))
        )
        self._classes = _character_classes()

    def borders(self, texts: RaggedArray) -> np.ndarray:
        """Return the UTF-8 byte offset of each word's start, followed by the last word's end."""
        data = texts.values
        special_spans = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[special_spans] = True
        classes = self._byte_classes(data)
        is_space = classes == _SPACE
        is_boundary = np.append(mark_key_changes(classes), True)
        # Split off the last character of a whitespace run; a plain space prefixes the next word.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
        is_boundary[_find_character_starts(data, np.flatnonzero(is_last_space))] = True
        is_boundary[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
        is_boundary |= is_hard_boundary

        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        spans = [
            match.span()
            for row in range(len(texts) if self._special else 0)
            for match in self._special.finditer(
                texts.values, *texts.offsets[row : row + 2]
            )
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        ascii_classes = bytearray(data).translate(
            self._classes[:128].tobytes().ljust(256, b"\0")
        )
        classes = np.frombuffer(ascii_classes, np.uint8)
        lead_positions = np.flatnonzero(data >= 0xC0)
        lengths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for length in (2, 3, 4):
            starts = lead_positions[
                (lengths == length) & (lead_positions + length <= len(data))
            ]
            code_points = data[starts].astype(np.int32) & (0x7F >> length)
            for offset in range(1, length):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            classes[starts + np.arange(length)[:, None]] = self._classes.take(
                code_points, mode="clip"
            )
        return classes


def _find_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation := (data[positions] >> 6 == 0b10) & (positions > 0)).any():
        positions = positions - is_continuation
    return positions


def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    for char_class, negated_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _SPACE: r"\S+",
    }.items():
        class_chars = Replace(Regex(negated_pattern), "").normalize_str(all_chars)
        classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes
