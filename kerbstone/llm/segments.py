"""Split texts at boundaries that no token can span, so that each distinct segment is encoded only once.

Under the usual byte-level BPE pre-tokenization patterns, two kinds of boundary are safe in any context:
between a letter or digit and a non-alphanumeric ASCII character, and between a visible character and a space
or line feed. Skipping a boundary is always safe, so only letters that are cheap to detect are treated as letters.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa

from kerbstone.llm.batches import to_binary_array, sizes_to_offsets, raw_bytes

_UNSURE, _VISIBLE, _LETTER = 0, 1, 2
_LATIN_AND_CYRILLIC = (*range(0xC0, 0x250), *range(0x400, 0x480))
_MAX_WHITESPACE_CODE_POINT = 0x3000


def segment_texts(
    texts: pa.Array, no_split_pattern: re.Pattern[bytes] | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the segments as a binary array, and the index of each text's first segment plus a final end offset."""
    content, sizes = raw_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    min_class, suffix_class = _build_boundary_tables()
    indices = np.flatnonzero(min_class[content[2:]] <= _LETTER) + 2
    is_boundary[indices] = (
        suffix_class[content[indices - 2], content[indices - 1]]
        >= min_class[content[indices]]
    )
    for match in no_split_pattern.finditer(content) if no_split_pattern else ():
        is_boundary[match.start() + 1 : match.end()] = False
    text_starts = sizes_to_offsets(sizes)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(content, boundaries), np.searchsorted(
        boundaries, text_starts
    )


@cache
def _build_boundary_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character class lookup tables used to detect boundaries.

    The first maps a byte to the minimum class the preceding character needs for a split between them.
    The second maps a pair of bytes to the class of the character that ends there.
    """
    min_class = np.full(256, _LETTER + 1, np.uint8)
    suffix_class = np.full((256, 256), _VISIBLE, np.uint8)
    for code in range(128):
        character = chr(code)
        if character.isalnum():
            suffix_class[:, code] = _LETTER
        else:
            min_class[code] = _VISIBLE if character in " \n" else _LETTER
            suffix_class[:, code] = _VISIBLE if "!" <= character <= "~" else _UNSURE
    for character in map(chr, _LATIN_AND_CYRILLIC):
        # Lowercasing a dotted capital I leaves a trailing combining mark, which merges with following punctuation.
        if character.lower().isalpha():
            suffix_class[tuple(character.encode())] = _LETTER
    for character in filter(
        str.isspace, map(chr, range(128, _MAX_WHITESPACE_CODE_POINT + 1))
    ):
        suffix_class[tuple(character.encode()[-2:])] = _UNSURE
    return min_class, suffix_class
