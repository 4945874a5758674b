"""Document fingerprints by winnowing: a few hashes that equal passages have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfold.llm.expressions import let

#: A text is read in units: words, of which very long ones are cut, so that texts without spaces work too.
UNIT = r"[^\s]{1,16}"

#: Low bits of a packed hash, which hold its place counted from the end: the smallest of equal hashes is the last.
PLACE_BITS = 27
LAST_PLACE = (1 << PLACE_BITS) - 1


def _windows(packed: Column, window: int) -> Column:
    """Minimum of every ``window`` neighbors, or of all if there are fewer."""
    spans, width = packed, 1
    while width < window:
        step = min(width, window - width)
        spans = let(spans, lambda s: F.zip_with(s, F.slice(s, step + 1, F.greatest(F.size(s), F.lit(1))), lambda a, b: F.least(a, b)))
        width += step
    return let(spans, lambda s: F.slice(s, 1, F.greatest(F.size(s) - window + 1, F.lit(1))))


def winnow(text: Column, gram: int = 5, window: int = 4) -> Column:
    """Packed fingerprint of a text: the smallest hash of every ``window`` runs of ``gram`` units, the last of equal ones.

    Texts that share ``gram + window - 1`` units in a row share a hash. A text of
    fewer than ``gram`` units has one hash; a NULL or blank one has none. See
    ``hashes`` and ``places`` for what a packed value holds.
    """

    def grams(units: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(units) - gram, F.lit(0))),
            lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*[F.get(units, i + k) for k in range(gram)]), 1 + PLACE_BITS), PLACE_BITS)
            + (LAST_PLACE - i),
        )

    units = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0)), lambda u: F.xxhash64(u))
    return let(
        units,
        lambda u: F.when(F.size(u) > 0, F.array_distinct(_windows(grams(u), window))).otherwise(F.array().cast("array<bigint>")),
    )


def hashes(packed: Column) -> Column:
    """The hashes of a packed fingerprint, in the order of the text."""
    return F.transform(packed, lambda p: F.shiftright(p, PLACE_BITS))


def places(packed: Column) -> Column:
    """For each hash of a packed fingerprint the unit where its run begins, from 0."""
    return F.transform(packed, lambda p: (F.lit(LAST_PLACE) - p.bitwiseAND(F.lit(LAST_PLACE))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct ``hashes`` of two fingerprints that both have; 1 if both have none.

    Packed values also hold places, so they differ where a passage has moved.
    """
    return let(
        F.struct(F.size(F.array_intersect(a, b)).alias("both"), F.size(F.array_union(a, b)).alias("all")),
        lambda n: F.when(n["all"] == 0, 1.0).otherwise(n.both / n["all"]),
    )


def fingerprint_documents(docs: DataFrame, gram: int = 5, window: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every text: ``id_col, hashes, places``, one row for each input row. Other columns are not read."""
    packed = docs.select(F.col(id_col), winnow(F.col(text_col), gram, window).alias("__packed"))
    return packed.select(F.col(id_col), hashes(F.col("__packed")).alias("hashes"), places(F.col("__packed")).alias("places"))
