"""Expressions for trimming, truncating and counting words in Unicode text. Lengths are in code points."""

import sys
from functools import cache
from itertools import groupby

from tallyrail.functions.expressions import quote

# All whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

TRUNCATION_MARKER = "...(truncated)"


def strip(text: str) -> str:
    """Strip leading and trailing whitespace from ``text``."""
    return f"btrim({text}, {quote(WHITESPACE)})"


def normalize_whitespace(text: str) -> str:
    """Trim ``text`` and collapse each run of whitespace to a single space."""
    # The pattern skips single plain spaces, which are by far the most common case.
    irregular_whitespace = quote(f"(?![!-~])(?! [!-~]){SPACE_PATTERN}++")
    return f"trim(regexp_replace({text}, {irregular_whitespace}, ' '))"


def preview(text: str, width: int) -> str:
    """Return a single line of at most ``width`` characters, truncating at a word boundary with `` ...`` if needed."""
    line = normalize_whitespace(text)
    prefix_pattern = quote(f"^.{{1,{width - 4}}} ")
    return f"if(length({line}) <= {width}, {line}, regexp_extract({line}, {prefix_pattern}, 0) || '...')"


def truncate(text: str, width: int) -> str:
    """If ``text`` exceeds ``width`` characters, truncate it to that length and append a marker. Idempotent."""
    return f"if(length({text}) > {width}, left({text}, {width}) || {quote(TRUNCATION_MARKER)}, {text})"


def word_count(text: str) -> str:
    """Count the maximal runs of alphanumeric characters in ``text``. Returns 0 for null."""
    return f"bigint(regexp_count(coalesce({text}, ''), {quote(_word_pattern())}))"


@cache
def _word_pattern() -> str:
    """Build the word regex. The JVM's Unicode tables may be older, so use Python's for its unassigned code points."""
    runs = (
        list(run)
        for is_word, run in groupby(map(chr, range(sys.maxunicode + 1)), str.isalnum)
        if is_word
    )
    ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    return r"[\p{L}\p{N}[\p{Cn}&&[" + ranges + "]]]+"
