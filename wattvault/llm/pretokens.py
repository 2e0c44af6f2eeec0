"""Build split patterns that produce the same pre-tokens as the ``tiktoken`` library.

``tiktoken`` and ``regex`` may use different Unicode versions, so a recently assigned character can
be a letter or digit in only one of them. The pattern's character classes are corrected for these
mismatches. The corrected pattern is slower, so it is only used on texts that contain one.
"""

import sys
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_UNICODE_CLASS = regex.compile(r"\\[pP]\{(\w+)\}")
_NEVER_MATCH_PATTERN = r"[^\s\S]"
_SURROGATES = range(0xD800, 0xE000)


def make_pattern_selector(pattern: str) -> Callable[[pa.Array], list[regex.Pattern]]:
    """Return a function that selects the compiled variant of ``pattern`` for each text in a batch.

    The returned function can run on executors without ``tiktoken``.
    """
    corrected_pattern = _UNICODE_CLASS.sub(_corrected_char_class, pattern)
    ranges = "".join(
        map(_mismatched_unicode_ranges, sorted(set(_UNICODE_CLASS.findall(pattern))))
    )
    mismatch_pattern = f"[{ranges}]" if ranges else _NEVER_MATCH_PATTERN

    def select_patterns(texts: pa.Array) -> list:
        original = regex.compile(pattern)
        corrected = regex.compile(corrected_pattern, regex.VERSION1)
        mismatch_mask = pc.match_substring_regex(texts, mismatch_pattern).to_pylist()
        return [
            corrected if has_mismatch else original for has_mismatch in mismatch_mask
        ]

    return select_patterns


def _corrected_char_class(found: regex.Match) -> str:
    """Return the symmetric difference of the character class and its mismatched characters."""
    ranges = _mismatched_unicode_ranges(found[1])
    return f"[{found[0]}~~[{ranges}]]" if ranges else found[0]


@cache
def _mismatched_unicode_ranges(category: str) -> str:
    """Return the character ranges that only one of the two libraries assigns to ``category``."""
    category_pattern = rf"\p{{{category}}}"
    code_points = chain(
        range(_SURROGATES.start), range(_SURROGATES.stop, sys.maxunicode + 1)
    )
    all_chars = "".join(map(chr, code_points))
    # An encode/decode round trip keeps only the characters that match the encoding's pattern.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        category,
        pat_str=category_pattern,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
    mismatches = np.array(
        sorted(
            map(ord, tiktoken_chars ^ set(regex.findall(category_pattern, all_chars)))
        ),
        int,
    )
    runs = np.split(mismatches, np.flatnonzero(np.diff(mismatches) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))
