"""Bottom-k sketches of texts: fingerprints that estimate how much two texts share.

A text's shingles are its runs of five words, compared without regard to
case. A sketch keeps the ``K`` smallest distinct shingle hashes as fixed-width
hexadecimal text, in ascending order. The sketch of a text made of parts is
the ``K`` smallest of the parts' hashes, so sketches merge across parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

K = 128
SHINGLE = 5
#: A hash is 48 bits, written as 12 hexadecimal digits.
BYTES = 6
RANGE = float(1 << 8 * BYTES)


def shingle_hashes(text: str, words: int = SHINGLE) -> np.ndarray:
    """Hashes of the runs of ``words`` words; a shorter text is one run, an empty one has none."""
    split = text.lower().split()
    if not split:
        return np.empty(0, np.uint64)
    each = pd.util.hash_array(np.array(split, object), categorize=False)
    words = min(words, len(each))
    joined = np.zeros(len(each) - words + 1, np.uint64)
    for i in range(words):
        joined = (joined ^ each[i:len(each) - words + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    return joined


def sketch_text(text: str, k: int = K) -> str:
    """The ``k`` smallest distinct hashes of a text's shingles."""
    hashes = np.unique(shingle_hashes(text) >> np.uint64(64 - 8 * BYTES))[:k]
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BYTES:].tobytes().hex()




def _merged(a: str, b: str, k: int = K) -> tuple[set, set, list]:
    """Both sketches' hashes, and the smallest of their union that both can vouch for."""
    first, second = ({s[i:i + 2 * BYTES] for i in range(0, len(s), 2 * BYTES)} for s in (a, b))
    return first, second, sorted(first | second)[:k]


def merge_texts(a: str, b: str, k: int = K) -> str:
    """The sketch of two parts together."""
    return "".join(_merged(a, b, k)[2])


def resemblance_of(a: str, b: str, k: int = K) -> float:
    """Estimated share of the two texts' distinct shingles that both have, 0 to 1; 1 for two empty texts."""
    if a == b:
        return 1.0
    first, second, least = _merged(a, b, k)
    return sum(x in first and x in second for x in least) / len(least)


def distinct_of(sketch: str, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    n = len(sketch) // (2 * BYTES)
    return float(n) if n < k else (k - 1) / ((int(sketch[-2 * BYTES:], 16) + 1) / RANGE)


def containment_of(a: str, b: str, k: int = K) -> float:
    """Estimated share of the first text's shingles that the second has, 0 to 1."""
    if not a:
        return 1.0
    both = resemblance_of(a, b, k) * distinct_of(merge_texts(a, b, k), k)
    return min(1.0, both / distinct_of(a, k))


@pandas_udf(StringType())
def sketch(text: pd.Series) -> pd.Series:
    """The text's sketch; empty for a null or empty text."""
    return pd.Series([sketch_text(t or "") for t in text], dtype=object)


@pandas_udf(DoubleType())
def resemblance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated resemblance of two sketches; a null sketch counts as empty."""
    return pd.Series([resemblance_of(x or "", y or "") for x, y in zip(a, b)], dtype=float)


@pandas_udf(DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share of the first sketch's text that the second holds."""
    return pd.Series([containment_of(x or "", y or "") for x, y in zip(a, b)], dtype=float)


@pandas_udf(DoubleType())
def distinct_shingles(a: pd.Series) -> pd.Series:
    """Estimated number of a sketched text's distinct shingles."""
    return pd.Series([distinct_of(x or "") for x in a], dtype=float)


def merge_sketches(column):
    """The sketch of an array of sketches: all of their hashes, the smallest first."""
    width = 2 * BYTES
    hashes = F.flatten(F.transform(column, lambda s: F.regexp_extract_all(s, F.lit(f"(.{{{width}}})"), 1)))
    return F.array_join(F.slice(F.array_sort(F.array_distinct(hashes)), 1, K), "")
