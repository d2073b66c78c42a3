"""Words and word windows of a text as column expressions.

``xxhash64`` values of windows are built by doubling: the hash of eight words joins the hashes
of two neighbouring four-word windows. That costs a few array passes for any window length,
where hashing a slice per position would read every word once per window it is in.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: anything between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: A word: ASCII letters and digits and all non-ASCII characters, for lower-cased text.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column, pattern: str = SPACED_WORD) -> Column:
    """All words of ``text`` in order; no words for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """``text`` with only the letters A-Z in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_window_hashes(df: DataFrame, words: str, length: int, out: str) -> DataFrame:
    """Add ``out``: for every word position, the hash of the ``length`` words from there on.

    Positions near the end, where fewer words are left, carry a hash of what is left; cut them
    off or compare the words. Explode the result with an ``_outer`` function: for the others the
    optimizer derives a filter on the array and would compute the array again inside it.
    """
    part = f"{out}_1"
    df = df.withColumn(part, F.transform(words, lambda w: F.xxhash64(w)))
    have, size, made = {1: part}, 1, [part]
    while size * 2 <= length:
        nxt = f"{out}_{size * 2}"
        df = df.withColumn(nxt, _joined(have[size], have[size], size))
        size *= 2
        have[size] = nxt
        made.append(nxt)
    whole, done = have[size], size
    while done < length:
        size = max(n for n in have if n <= length - done)
        nxt = f"{out}_{done + size}_all"
        df = df.withColumn(nxt, _joined(whole, have[size], done))
        whole, done = nxt, done + size
        made.append(nxt)
    return df.withColumn(out, F.col(whole)).drop(*made)


def _joined(left: str, right: str, gap: int) -> Column:
    return F.transform(left, lambda h, i: F.xxhash64(h, F.get(F.col(right), i + gap)))


def covered(starts: Column, length: Column) -> Column:
    """The distinct positions that windows of ``length`` words from ``starts`` on cover."""
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda p: F.sequence(p, p + length - 1))))
