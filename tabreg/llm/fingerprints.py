"""SimHash fingerprints of documents and a search among them, in DataFrame operations alone.

Every term's 64-bit hash votes with the term's weight on each bit of the
fingerprint. To find all fingerprints within a Hamming radius, the bits are cut
into radius + 2 blocks. Differences leave at least two blocks whole, so tables
keyed by every pair of blocks hold all answers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_END = r"[^\p{L}\p{N}]+"
RADIUS = 3
_PAIR = (1 << 32) + 1


def term_weight(term: Column) -> Column:
    """Longer words say more about a text: 8 for each letter beyond three, up to 32 letters, and 1 for any word."""
    size = F.length(term)
    return F.when(size == 0, 0).otherwise(8 * F.greatest(F.least(size, F.lit(32)) - 3, F.lit(0)) + 1).cast("long")


def fingerprint_texts(rows: DataFrame, *key: str) -> DataFrame:
    """Columns `key` and `print`, the fingerprint of `text`, one row for each distinct `key`.

    Equal texts have equal fingerprints. A text without words, or null, has
    fingerprint zero. Rows that agree in `key` are read as one long text.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), WORD_END)
    terms = rows.select(*key, F.explode(words).alias("term")).select(*key, F.xxhash64("term").alias("h"), term_weight(F.col("term")).alias("w"))
    # Each sum counts two bits, b in its lower and b + 32 in its upper half.
    halves = [F.sum(F.shiftrightunsigned("h", b).bitwiseAND(F.lit(_PAIR)) * F.col("w")).alias(f"v{b}") for b in range(32)]
    votes = terms.groupBy(*key).agg(F.sum("w").alias("all"), *halves)
    bits = [F.when(2 * F.col(f"v{b}").bitwiseAND(F.lit(2**32 - 1)) > F.col("all"), F.lit(1 << b)).otherwise(0) for b in range(32)]
    bits += [F.when(2 * F.shiftrightunsigned(f"v{b}", 32) > F.col("all"), F.lit((1 << (b + 32)) - (1 << 64 if b == 31 else 0))).otherwise(0) for b in range(32)]
    return votes.select(*key, sum(bits[1:], bits[0]).cast("long").alias("print"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def fingerprints_within(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, print, distance): for each distinct `print` of `queries` all of `prints` within `radius` bits.

    Null fingerprints match nothing.
    """
    blocks = radius + 2
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in pair) for pair in combinations(range(blocks), 2)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        entries = [F.struct(F.lit(n).alias("table"), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("blocks")) for n, m in enumerate(masks)]
        distinct = df.select("print").where("print is not null").distinct()
        return distinct.select(F.col("print").alias(name), F.explode(F.array(*entries)).alias("e")).select(name, "e.*")

    found = tables(queries, "query").join(tables(prints, "print"), ["table", "blocks"])
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("print")))
    return found.select("query", "print", distance.alias("distance")).where(F.col("distance") <= radius).distinct()
