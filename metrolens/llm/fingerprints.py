"""Document fingerprints: a homomorphic hash of the multiset of paragraphs.

Every paragraph (a line of the text, blank ones included) hashes to a wide vector,
and a document is the sum of its paragraphs' vectors modulo a power of two. The
order of paragraphs doesn't matter, and a paragraph can be added to or taken from
a fingerprint without the rest of the text.

The first lanes hash the paragraph as a whole and tell different multisets apart.
The others add +1 or -1 for each pair of neighbouring words, so that the cosine of
two fingerprints estimates how much text they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wide enough that the word lanes of no single text wrap, which would spoil their cosine.
MODULUS_BITS = 32
#: 4 hashes of 64 bits give 16 lanes; 2 hashes of 63 bits give 126.
EXACT_HASHES, EXACT_LANES, WORD_HASHES, WORD_LANES = 4, 16, 2, 126
LANES = EXACT_LANES + WORD_LANES
#: Three counters share a 64-bit sum, so a part of a text has under 2**21 word pairs.
_SLOT, _SLOTS = 21, 3
_PART_BITS = 20


def _modulo(c: Column) -> Column:
    return c.bitwiseAND(F.lit((1 << MODULUS_BITS) - 1))


def _centred(c: Column) -> Column:
    """A residue as the signed number nearest to 0."""
    half = 1 << (MODULUS_BITS - 1)
    return _modulo(c + half) - half


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (LANES numbers below 2**MODULUS_BITS), a row for
    each distinct ``keys``, which must name one text.

    A null text counts as empty, which is one empty paragraph. If ``texts`` is already
    partitioned by some of ``keys``, nothing is shuffled; else only sums are."""
    lines = texts.select(*keys, F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_line", "_p"))
    exact = [f"_e{i}" for i in range(EXACT_HASHES)]
    words = lines.select(*keys, "_line", *(F.xxhash64(F.lit(i), "_p").alias(c) for i, c in enumerate(exact)), F.split("_p", " ").alias("_w"))
    # The last word has no neighbour; the hash then skips the null.
    pairs = F.zip_with("_w", F.slice("_w", 2, F.size("_w")), lambda a, b: F.xxhash64(a, b))
    hashed = words.select(*keys, "_line", *exact, F.posexplode(pairs).alias("_at", "_h0"))
    hashed = hashed.withColumns({"_part": F.shiftright("_at", _PART_BITS), "_h1": F.xxhash64("_h0")})
    mask = sum(1 << (_SLOT * s) for s in range(_SLOTS))
    sums = [F.sum(F.shiftrightunsigned(f"_h{k}", i).bitwiseAND(F.lit(mask))).alias(f"_s{k}_{i}") for k in range(WORD_HASHES) for i in range(_SLOT)]
    parts = hashed.groupBy(*keys, "_line", "_part", *exact).agg(F.count("*").alias("_n"), *sums)

    whole = [F.when(F.col("_part") == 0, F.shiftrightunsigned(c, 16 * j).bitwiseAND(F.lit(0xFFFF))).otherwise(0) for c in exact for j in range(4)]
    one = (1 << _SLOT) - 1
    signed = [
        2 * F.shiftrightunsigned(f"_s{k}_{i}", _SLOT * s).bitwiseAND(F.lit(one)) - F.col("_n")
        for k in range(WORD_HASHES) for i in range(_SLOT) for s in range(_SLOTS)
    ]
    lanes = [f"_l{i}" for i in range(LANES)]
    total = parts.groupBy(*keys).agg(*(F.sum(x).alias(c) for x, c in zip([*whole, *signed], lanes, strict=True)))
    return total.select(*keys, F.array(*(_modulo(F.col(c)) for c in lanes)).alias("fingerprint"))


def added(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: _modulo(x + y))


def removed(a: Column, b: Column) -> Column:
    """Fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: _modulo(x - y))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word pairs, 0 to 1; 1 for equal fingerprints. The
    estimate's standard error is about 0.09."""
    x, y = (F.transform(F.slice(v, EXACT_LANES + 1, WORD_LANES), _centred) for v in (a, b))

    def dot(p: Column, q: Column) -> Column:
        return F.aggregate(F.zip_with(p, q, lambda i, j: (i * j).cast("double")), F.lit(0.0), lambda t, z: t + z)

    cosine = F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))


def as_text(fingerprint: Column) -> Column:
    """Eight lowercase hex digits a lane."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), MODULUS_BITS // 4, "0")), ""))
