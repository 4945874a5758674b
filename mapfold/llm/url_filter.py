"""Allow and block lists for web addresses, matched by the longest rule that fits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Every executor gets the rules whole; a longer list has to be split by top-level domain.
MAX_RULES = 2_000_000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class _Node:
    """A place in the trie: what may follow, and the rules that end here.

    ``ends`` maps the start of a next path segment to (verdict, rule): a rule
    for ``/en/`` ends after the segment ``en`` with an empty start. ``reach``
    is the length of the longest start.
    """

    __slots__ = ("ends", "labels", "reach", "segments")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}
        self.reach = 0


class RuleTrie:
    """Rules under their host labels from the right, then their path segments from the left."""

    def __init__(self, rules: Iterable[tuple[str, str]], max_rules: int = MAX_RULES) -> None:
        """``rules`` are (verdict, ``host/path``) with verdict ``allow`` or ``block``.

        If the same rule is given with both verdicts, ``block`` holds.
        """
        self.root = _Node()
        for n, (verdict, rule) in enumerate(rules, 1):
            if verdict not in ("allow", "block"):
                raise ValueError(f"verdict of {rule!r} is {verdict!r}, not allow or block")
            if n > max_rules:
                raise ValueError(f"more than {max_rules} rules; split the list by top-level domain")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, last = (slash + path).split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.reach = max(node.reach, len(last))
            if node.ends.get(last, ("allow",))[0] == "allow":
                node.ends[last] = (verdict, rule)

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """(verdict, rule) of the longest rule whose host is this host or a parent of it and whose path starts this path.

        Length is that of the rule's text; of two equally long ones the rule with the longer host wins.
        """
        best: tuple[str, str] | None = None
        node: _Node | None = self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            at: _Node | None = node
            for segment in segments:
                for k in range(min(len(segment), at.reach) + 1):
                    found = at.ends.get(segment[:k])
                    if found and (best is None or len(found[1]) >= len(best[1])):
                        best = found
                at = at.segments.get(segment)
                if at is None:
                    break
        return best


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Give every row of ``pages`` the verdict of the longest rule that fits its URL.

    Returns ``id_col, host, path, rule, verdict``, one row for each input row,
    repeated rows included. Without a fitting rule, ``rule`` is NULL and
    ``verdict`` is ``default``; a URL that is NULL or has no ``://`` has an
    empty host and path, which no rule fits. Other columns of ``pages`` are not read.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    url = F.col(url_col)
    parts = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    schema = StructType([*parts.schema]).add("rule", "string").add("verdict", "string")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = trie.value.longest
        for batch in batches:
            found = [find(h, p) or (default, None) for h, p in zip(batch[1].to_pylist(), batch[2].to_pylist())]
            verdicts = pa.array([v for v, _ in found], pa.string())
            named = pa.array([r for _, r in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, named, verdicts], names=schema.names)

    return parts.mapInArrow(judge, schema)
