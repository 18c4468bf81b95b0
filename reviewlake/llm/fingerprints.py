"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint keeps the ``k`` smallest distinct hashes of a text's shingles of
five words, lower-cased.  It is an array of longs in ascending order, so
fingerprints of parts merge into that of the whole.  Null and blank texts have
an empty fingerprint; shorter texts have one shingle of all their words.
Estimates from 256 hashes are off by about 0.03 at most one time in three.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.llm.columns import let, windows, words

K = 256


def fingerprint(text: Column, k: int = K, width: int = 5) -> Column:
    tokens = F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))
    return F.slice(F.sort_array(F.array_distinct(windows(tokens, width))), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of both texts (1 if both are empty)."""
    return let(F.struct(a.alias("a"), b.alias("b")), lambda s: let(
        merge(s.a, s.b, k),
        lambda m: F.when(F.size(m) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(s.a, s.b), m)) / F.size(m)),
    ))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, F.lit(-1)).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too (1 if ``a`` is empty)."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The fingerprint as lower-case hexadecimal digits, 16 for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
