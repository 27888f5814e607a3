"""Pre-tokenize text using the Unicode 16.0 letter and number classes, matching tiktoken.

The ``regex`` module tracks later Unicode versions. Without pinning, it would produce different
splits, and therefore different token IDs, around characters added since 16.0.
"""

import sys
import unicodedata
from functools import cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Letters and numbers added in Unicode 15.1 and 16.0, which Python only fully covers from 3.14.
_RANGES_ADDED_THROUGH_UNICODE_16 = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B
    1138E 11390-113B5 113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D
    16130-16139 16D40-16D6C 16D70-16D79 18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA 2EBF0-2EE5D
"""


class RegexSplitter:
    r"""Splits text with a regex whose ``\p{L}`` and ``\p{N}`` are pinned to Unicode 16.0."""

    def __init__(self, pattern: str):
        self._newer = newer_chars = _post_unicode_16_char_class()
        pinned = regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{newer_chars}]", pattern
        )
        self._patterns = regex.compile(pattern), regex.compile(pinned, regex.V1)

    def split(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's matches. Texts with no newer characters use the faster plain regex."""
        has_newer = (
            pc.match_substring_regex(texts, self._newer).fill_null(False).to_pylist()
        )
        return [
            pa.array(
                self._patterns[use_pinned].findall(text or "", concurrent=False),
                pa.string(),
            )
            for text, use_pinned in zip(texts.to_pylist(), has_newer)
        ]


@cache
def _post_unicode_16_char_class() -> str:
    """Build a character class of the letters and numbers added after Unicode 16.0.

    A trailing noncharacter ensures that the class is never empty.
    """
    ranges = (
        [int(bound, 16) for bound in entry.split("-")]
        for entry in _RANGES_ADDED_THROUGH_UNICODE_16.split()
    )
    added = {code for bounds in ranges for code in range(bounds[0], bounds[-1] + 1)}
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unknown = (
        ord(char) for char in alnum_chars if unicodedata.category(char)[0] not in "LN"
    )
    newer = enumerate(code for code in unknown if code not in added)
    runs = [
        [chr(code) for _, code in run]
        for _, run in groupby(newer, lambda pair: pair[1] - pair[0])
    ]
    return (
        "[" + "".join(f"{run[0]}-{run[-1]}" for run in runs) + chr(sys.maxunicode) + "]"
    )
