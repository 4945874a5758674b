"""Helpers for long column expressions on arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements of an array that are summed up one after the other.
RUN = 256


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to ``value``, which is worked out only once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _scan(lengths: Column, start: Column) -> Column:
    """``start`` and the running totals from there, one element more than ``lengths`` has."""
    return F.aggregate(lengths, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))


def totals_before(lengths: Column) -> Column:
    """For each element of an array of longs the sum of those before it.

    The array is cut into runs, as the work for one run grows with the square of its length.
    """
    zero = F.lit(0).cast("long")
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(lengths) - 1) / RUN).cast("int"))),
        lambda i: F.slice(lengths, i * RUN + 1, RUN),
    )
    return let(
        runs,
        lambda runs: F.flatten(
            F.zip_with(
                runs,
                F.slice(_scan(F.transform(runs, lambda r: F.aggregate(r, zero, lambda a, n: a + n)), zero), 1, F.size(runs)),
                lambda run, start: F.slice(_scan(run, start), 1, F.size(run)),
            )
        ),
    )
