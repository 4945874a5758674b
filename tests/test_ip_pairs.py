"""Address rule, pair counts and their totals on small hand-built logs."""

from __future__ import annotations

import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mapfold.operators import ip_pairs

ASCII_WS = " \t\n\x0b\x0c\r"

LINES = [
    "10.0.0.1 10.0.0.2",
    "10.0.0.1\t10.0.0.2",
    "10.0.0.2 10.0.0.1",
    "10.0.0.9 10.0.0.10",
    "10.0.0.3 10.0.0.3",
    "256.0.0.1 10.0.0.2",
    "010.0.0.1 10.0.0.2",
    "10.0.0.1",
    "",
    # odd rows: padding, CR, a vertical tab, a no-break space, full-width digits, a trailing dot,
    # IPv6, a line separator after the second address, and a junk tail.
    "   10.0.0.1 10.0.0.2 443 tcp 10 2026-03-04T10:22:31Z  \r",
    "10.0.0.1\x0b10.0.0.2",
    "10.0.0.1 10.0.0.2",
    "１０.0.0.1 10.0.0.2",
    "10.0.0.1 10.0.0.2.",
    "fd00::1 10.0.0.2",
    "10.0.0.1 10.0.0.2 ",
    "0.0.0.0 255.255.255.255 " + "x" * 5000,
]


def expected_pair(line: str):
    """The address rule written out plainly in Python, for comparison."""
    fields = line.strip(ASCII_WS)
    parts = [p for p in __import__("re").split(f"[{ASCII_WS}]+", fields) if p] if fields else []
    if len(parts) < 2:
        return None

    def valid(text: str) -> bool:
        octets = text.split(".")
        if len(octets) != 4:
            return False
        for o in octets:
            if not o or not all(c in "0123456789" for c in o):
                return False
            if len(o) > 1 and o[0] == "0":
                return False
            if int(o) > 255:
                return False
        return True

    if valid(parts[0]) and valid(parts[1]):
        return parts[0], parts[1]
    return None


def _lines(spark, lines):
    return spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "id long, line string")


def test_fixture_lines_split_exactly(spark):
    df = _lines(spark, LINES)
    accepted = {r.id: (r.src_ip, r.dst_ip) for r in ip_pairs.extract_ip_pairs(df, keep=("id",)).collect()}
    rejected = {r.id for r in ip_pairs.rejected_lines(df).collect()}
    for i, line in enumerate(LINES):
        want = expected_pair(line)
        if want is None:
            assert i in rejected and i not in accepted, repr(line)
        else:
            assert accepted.get(i) == want and i not in rejected, repr(line)
    assert accepted[9] == ("10.0.0.1", "10.0.0.2")
    assert 11 in rejected and 12 in rejected and 15 in rejected


def test_directed_and_undirected_counts(spark):
    df = _lines(spark, LINES[:9])
    pairs = ip_pairs.extract_ip_pairs(df)
    directed = {(r.src_ip, r.dst_ip): r.n for r in ip_pairs.count_pairs(pairs).collect()}
    assert directed == {
        ("10.0.0.1", "10.0.0.2"): 2,
        ("10.0.0.2", "10.0.0.1"): 1,
        ("10.0.0.3", "10.0.0.3"): 1,
        ("10.0.0.9", "10.0.0.10"): 1,
    }
    undirected = {(r.src_ip, r.dst_ip): r.n for r in ip_pairs.count_pairs_undirected(pairs).collect()}
    assert undirected == {
        ("10.0.0.1", "10.0.0.2"): 3,
        ("10.0.0.3", "10.0.0.3"): 1,
        ("10.0.0.10", "10.0.0.9"): 1,
    }


def test_totals_and_empty_input(spark):
    flows = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("a", "b"), ("c", None), (None, "c"), ("A", "b")], "src_ip string, dst_ip string"
    )
    row = ip_pairs.pair_totals(flows).first()
    assert (row.flows, row.directed_pairs, row.undirected_pairs) == (4, 3, 2)
    empty = flows.where(F.lit(False))
    row = ip_pairs.pair_totals(empty).first()
    assert (row.flows, row.directed_pairs, row.undirected_pairs) == (0, 0, 0)
    assert ip_pairs.count_pairs(empty).count() == 0
    assert ip_pairs.approx_distinct_pairs(empty).first().pairs_estimate == 0


def test_top_pairs_keeps_ties(spark):
    rows = [("s", f"d{i}", 5) for i in range(3)] + [("s", f"e{i}", 4) for i in range(4)] + [("s", "f", 1)]
    counts = spark.createDataFrame(rows, "src_ip string, dst_ip string, n long")
    top = {(r.dst_ip, r.rank) for r in ip_pairs.top_pairs(counts, ranks=4).collect()}
    assert top == {("d0", 1), ("d1", 1), ("d2", 1), ("e0", 4), ("e1", 4), ("e2", 4), ("e3", 4)}
    assert ip_pairs.top_pairs(counts, ranks=3).count() == 3


def test_peers_sources_and_summary(spark):
    df = spark.createDataFrame(
        [("c1", "1.1.1.1 2.2.2.2"), ("c1", "1.1.1.1 2.2.2.2"), ("c1", "1.1.1.1 1.1.1.1"), ("c2", "junk"),
         ("c2", "2.2.2.2 1.1.1.1")],
        "collector string, line string",
    )
    counts = ip_pairs.count_pairs(ip_pairs.extract_ip_pairs(df))
    peers = {r.src_ip: (r.peers, r.lines) for r in ip_pairs.peers_per_source(counts).collect()}
    assert peers == {"1.1.1.1": (2, 3), "2.2.2.2": (1, 1)}
    sources = {r.dst_ip: (r.sources, r.lines) for r in ip_pairs.sources_per_destination(counts).collect()}
    assert sources == {"2.2.2.2": (1, 2), "1.1.1.1": (2, 2)}
    summary = {r.collector: (r.lines, r.accepted, r.rejected) for r in ip_pairs.validation_summary(df).collect()}
    assert summary == {"c1": (3, 3, 0), "c2": (2, 1, 1)}


octet_text = st.one_of(
    st.integers(0, 300).map(str),
    st.sampled_from(["00", "01", "007", "", "1a", "１", "-1"]),
)
address_text = st.one_of(
    st.lists(octet_text, min_size=3, max_size=5).map(".".join),
    st.sampled_from(["::1", "fd00::994", "10.0.0.1.", ".10.0.0.1", "10..0.1"]),
)
separator = st.text(alphabet=ASCII_WS + "  x", min_size=0, max_size=3)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(separator, address_text, separator, address_text, separator), min_size=1, max_size=30))
def test_address_rule_matches_plain_python(spark, parts):
    lines = ["".join(p) for p in parts]
    df = _lines(spark, lines)
    got = {r.id: (r.src_ip, r.dst_ip) for r in ip_pairs.extract_ip_pairs(df, keep=("id",)).collect()}
    rejected = {r.id for r in ip_pairs.rejected_lines(df).collect()}
    assert len(got) + len(rejected) == len(lines)
    for i, line in enumerate(lines):
        want = expected_pair(line)
        assert got.get(i) == want, repr(line)
        if want:
            ipaddress.IPv4Address(want[0])


def test_missing_numbers_within_and_between_blocks(spark):
    rows = [("x", n) for n in (1, 2, 2, 5, 9, 10, 31, 32)] + [("y", 7), ("y", 7)]
    gaps = ip_pairs.missing_numbers(spark.createDataFrame(rows, "collector string, seq long"), block=10)
    assert sorted(tuple(r) for r in gaps.collect()) == [("x", 3, 4, 2), ("x", 6, 8, 3), ("x", 11, 30, 20)]


def test_compare_counts_keeps_pairs_of_either_side(spark):
    counts = lambda *rows: spark.createDataFrame(rows, "src_ip string, dst_ip string, n long")
    got = ip_pairs.compare_counts(counts(("a", "b", 2), ("a", "c", 1)), counts(("a", "b", 3), ("d", "c", 4)))
    assert sorted(tuple(r) for r in got.collect()) == [("a", "b", 2, 3, -1), ("a", "c", 1, 0, 1), ("d", "c", 0, 4, -4)]
