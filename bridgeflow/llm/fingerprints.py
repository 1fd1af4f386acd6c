"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighted by how often it occurs.  For every word and
sample number there are random values that depend on nothing else: gamma variates r and c
and a uniform b.  With them a word's weight w is rounded down to a point y of a geometric
grid, ln y = r * (floor(ln w / r + b) - b), and the word gets the rank c / (y * exp(r)).  The
word of least rank, together with its grid point, is the document's sample.  Two documents
draw the same sample with a probability equal to their generalised Jaccard similarity: the
sum of their words' smaller weights divided by that of the larger ones.

Everything is built-in column functions.  A document's words are counted within its row, and
the least ranks are combined before the shuffle, which moves a few rows per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Samples are drawn in blocks, which keeps the generated code small enough to be compiled.
#: A block's samples share r; each of them has the right distribution nevertheless.
BLOCKS, BLOCK = 6, 8
SAMPLES = BLOCKS * BLOCK
#: Hexadecimal digits that a sample has in the fingerprint.
DIGITS = 4

_SPACES = r"[ \t\n\x0B\f\r]+"
#: A word and its repeats, where equal words follow one another.
_RUN = r"([^ ]+)(?: \1(?![^ ]))*+"
#: Logarithms of ranks lie between -100 and 28, so a shifted one has 7 bits before the point.
_ID_BITS, _RANK_BITS = 31, 25


def _uniform(bits: str, low: int, width: int) -> Column:
    """``width`` bits from ``low`` on as a number between 0 and 1, never either."""
    return (F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) / float(1 << width)


def _gamma(bits: str, width: int) -> Column:
    """A gamma variate of shape 2 from the lowest twice ``width`` bits."""
    return -F.ln(_uniform(bits, 0, width) * _uniform(bits, width, width))


def _rank(bits: str) -> Column:
    """A word's rank in the upper bits, and in the lower ones which word and grid point it is."""
    b = _uniform(bits, 48, 16)
    point = F.floor(F.col("_steps") + b)
    log_rank = F.ln(_gamma(bits, 24)) - F.col("_r") * (point - b + 1)
    rank = ((log_rank + 100) * float(1 << _RANK_BITS)).cast("long")
    return F.shiftleft(rank, _ID_BITS).bitwiseOR(F.col(bits).bitwiseXOR(point).bitwiseAND(F.lit((1 << _ID_BITS) - 1)))


def _packed(samples: list[str]) -> Column:
    """16 bits of each of four samples as one number, 0 where there are none."""
    bits = [F.shiftleft(F.xxhash64(s).bitwiseAND(F.lit(0xFFFF)), 16 * i) for i, s in enumerate(reversed(samples))]
    return F.when(F.col(samples[0]).isNull(), F.lit(0).cast("long")).otherwise(
        bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3]))


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``fingerprint``, in which every sample has 4 digits.

    Words are split at spaces, tabs, line feeds, vertical tabs, form feeds and carriage
    returns and taken as they are.  Texts with equal words have equal fingerprints; a text
    without words, or NULL, has one of zeros.  Rows that are equal in all other columns count
    as one document, so these must tell the documents apart.  If the documents are already
    dealt out by one of these columns, they are not shuffled.
    """
    names = [c for c in docs.columns if c != text]
    doc = [f"_doc{i}" for i in range(len(names))]
    ordered = F.array_join(F.sort_array(F.split(text, _SPACES)), " ")
    found = F.regexp_extract_all(ordered, F.lit(_RUN), F.lit(0))
    runs = docs.select(*[F.col(n).alias(d) for n, d in zip(names, doc)], F.explode_outer(found).alias("_run"))
    word = F.substring_index("_run", " ", 1)
    weight = (F.octet_length("_run") + 1) / (F.octet_length(word) + 1)
    words = runs.select(*doc, F.when(F.col("_run") != "", F.xxhash64(word)).alias("_word"), F.ln(weight).alias("_log_weight"))
    blocks = words.select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("_block"))
    bits = blocks.select(*doc, "_word", "_block", "_log_weight", F.xxhash64("_word", "_block").alias("_shared"), *[
        F.xxhash64("_word", "_block", F.lit(i)).alias(f"_{i}") for i in range(BLOCK)])
    bits = bits.withColumn("_r", _gamma("_shared", 32)).withColumn("_steps", F.col("_log_weight") / F.col("_r"))
    least = bits.groupBy(*doc, "_block").agg(*[
        F.min(F.when(F.col("_word").isNotNull(), _rank(f"_{i}"))).alias(f"_{i}") for i in range(BLOCK)])
    quads = [_packed([f"_{i + j}" for j in range(4)]).alias(f"q{i}") for i in range(0, BLOCK, 4)]
    parts = least.select(*doc, F.struct("_block", *quads).alias("_part")).groupBy(*doc).agg(
        F.array_sort(F.collect_list("_part")).alias("_parts"))
    digits = F.transform("_parts", lambda p: F.concat(*[F.lpad(F.hex(p[f"q{i}"]), 4 * DIGITS, "0") for i in range(0, BLOCK, 4)]))
    return parts.select(*[F.col(d).alias(n) for n, d in zip(names, doc)], F.lower(F.array_join(digits, "")).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """The share of samples that two fingerprints have in common, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.lit(DIGITS * SAMPLES), F.lit(DIGITS))
    same = F.filter(starts, lambda at: F.col(a).substr(at, F.lit(DIGITS)) == F.col(b).substr(at, F.lit(DIGITS)))
    return F.size(same) / SAMPLES
