"""Column functions for text analysis: normalize, strip, tokenize, n-grams.

All but :func:`normalize_text` compile to JVM expressions inside whole-stage
code generation.  Unicode compatibility decomposition (NFKD) has no Spark
built-in, but most characters become one other character or none, which Spark
can replace.  Only texts with characters that become several ('ﬁ', '½') are
normalized in an Arrow function, which hands them on a few at a time to keep its
memory small.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType

# The 32 printable ASCII characters that are neither letters, digits nor space.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Texts held as Python strings at once.
FOLDED_AT_ONCE = 200
#: Texts with characters from here on are normalized in Python; there are few beyond ideographs.
FOLDED_BELOW = 0x30000

WHITESPACE_RUN = r"(?U)\s+"


def fold_text(text: str | None) -> str | None:
    """Lower-case with full case mapping, NFKD, then drop combining marks."""
    if text is None:
        return None
    lowered = text.lower()
    if lowered.isascii():
        return lowered
    decomposed = unicodedata.normalize("NFKD", lowered)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.arrow_udf(StringType())
def _fold_array(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for start in range(0, len(texts), FOLDED_AT_ONCE):
            yield pa.array(map(fold_text, texts.slice(start, FOLDED_AT_ONCE).to_pylist()), pa.string())


def _ranges(points: Iterable[int]) -> str:
    """Java regex class body of ascending code points."""
    ranges: list[tuple[int, int]] = []
    for point in points:
        if ranges and ranges[-1][1] == point - 1:
            ranges[-1] = (ranges[-1][0], point)
        else:
            ranges.append((point, point))
    return "".join(_java_char(a) if a == b else f"{_java_char(a)}-{_java_char(b)}" for a, b in ranges)


@functools.lru_cache(maxsize=1)
def single_folds() -> tuple[str, str, str]:
    """Characters that :func:`fold_text` replaces or deletes one by one, their replacements, and a regex class body of all others.

    Deleted characters come last and have no replacement.  The others become
    several characters, depend on their neighbours (the capital sigma) or lie
    beyond the planes in use.
    """
    folds = {point: fold_text(chr(point)) for point in range(FOLDED_BELOW) if not 0xD800 <= point < 0xE000}
    several = [point for point, folded in folds.items() if len(folded) > 1 or chr(point) == "Σ"]
    replaced = [point for point, folded in folds.items() if len(folded) == 1 and folded != chr(point)]
    deleted = [point for point, folded in folds.items() if not folded]
    return "".join(map(chr, replaced + deleted)), "".join(folds[point] for point in replaced), _ranges([*several, *range(FOLDED_BELOW, sys.maxunicode + 1)])


def normalize_text(text: Column) -> Column:
    """Lower case, compatibility decomposition, combining marks removed.

    'Don't e-mail the CAFÉ' gives 'don't e-mail the cafe'; 'ﬁn x²' gives
    'fin x2'.  Punctuation, digits and white space are kept.  Only texts with
    characters that become several go through Python.
    """
    plain = F.octet_length(text) == F.char_length(text)
    single, replacements, others = single_folds()
    in_python = ~plain & text.rlike(rf"[\x{{80}}-\x{{10FFFF}}&&[{others}]]")
    return F.coalesce(_fold_array(F.when(in_python, text)), F.when(plain, F.lower(text)), F.translate(text, single, replacements))


def _java_char(cp: int) -> str:
    return f"\\x{{{cp:X}}}"


@functools.lru_cache(maxsize=1)
def digit_class() -> str:
    """Java regex class body of every character Unicode gives a digit numeric type.

    Built from the running Python's Unicode database: decimal digits plus the
    digit numeric type (superscripts, circled digits, ...), as ranges.
    """
    return _ranges(point for point in range(sys.maxunicode + 1) if chr(point).isdigit())


def punctuation_class() -> str:
    """Java regex class body of the 32 ASCII punctuation marks."""
    return "".join(_java_char(ord(c)) for c in ASCII_PUNCTUATION)


def strip_punctuation_digits(text: Column) -> Column:
    """Delete ASCII punctuation and Unicode digits without inserting spaces ('e-mail' → 'email').

    ASCII characters meet three ranges only, not the hundreds of digits beyond them.
    """
    return F.regexp_replace(text, rf"[!-@\[-`{{-~[\x{{80}}-\x{{10FFFF}}&&[{digit_class()}]]]", "")


def strip_punctuation(text: Column) -> Column:
    """Delete the 32 ASCII punctuation marks only (digits stay)."""
    return F.regexp_replace(text, f"[{punctuation_class()}]", "")


def split_words(text: Column) -> Column:
    """Split on runs of Unicode white space and drop empty pieces; null gives []."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN), lambda t: t != "")


def tokenize(text: Column) -> Column:
    """Word tokens of already cleaned text: a white-space split."""
    return split_words(text)


def clean_tokens(text: Column) -> Column:
    """The built-in analysis up to tokens: normalize, strip punctuation and digits, split."""
    return tokenize(strip_punctuation_digits(normalize_text(text)))


def ngrams(tokens: Column, lo: int, hi: int) -> Column:
    """All space-joined n-grams for n from ``lo`` to ``hi``, by n then position.

    A token list shorter than n contributes nothing for that n.
    """
    if not 1 <= lo <= hi:
        raise ValueError(f"n-gram range must satisfy 1 <= lo <= hi, got ({lo}, {hi})")
    if lo == hi == 1:
        return tokens

    def of_size(n: int) -> Column:
        if n == 1:
            return tokens
        count = F.size(tokens) - F.lit(n) + F.lit(1)
        return F.when(
            count > 0,
            F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, F.lit(n)), " ")),
        ).otherwise(F.array().cast("array<string>"))

    return F.concat(*[of_size(n) for n in range(lo, hi + 1)])
