"""The operators under one roof, with the signatures a caller of the jobs expects.

| Operator | What it does |
| --- | --- |
| ``read_records`` | Loads text lines, delimited records or Parquet |
| ``write_files`` | Saves a result as files |
| ``write_database`` | Stores a result in a database table |
| ``extract_ip_pairs`` | Takes two addresses from each log line; bad lines set aside |
| ``count_ip_pairs`` | Counts each directed (or unordered) address pair |
| ``mean_by`` | Count and arithmetic mean, overall or per key |
| ``store_means`` | ``mean_by`` then ``write_database`` |
| ``list_triangles`` | Cleans an edge list and finds each triangle once |
| ``color_triangles`` | Different colors for triangles that share a side |
| ``color_corners`` | Vertex colors so each triangle has three different corner colors |
| ``classify_triangles`` | Whether each triangle's corners show 1, 2 or 3 colors |
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapfold.functions.addresses import is_ipv4, line_fields
from mapfold.operators import coloring, graph, ip_pairs, means, mesh
from mapfold.sources import database
from mapfold.sources.files import read_records, write_files

__all__ = [
    "read_records",
    "write_files",
    "write_database",
    "extract_ip_pairs",
    "count_ip_pairs",
    "mean_by",
    "store_means",
    "list_triangles",
    "color_triangles",
    "color_corners",
    "classify_triangles",
]


def write_database(df: DataFrame, url: str, table: str, mode: str = "errorifexists", **options: str) -> None:
    """Writes ``df`` to a JDBC table in one of Spark's save modes (driver, user, ... as options)."""
    database.write_table(df, database.Database(url, dict(options)), table, mode=mode)


def extract_ip_pairs(df: DataFrame, line: str = "line", src_field: int = 0, dst_field: int = 1
                     ) -> tuple[DataFrame, DataFrame]:
    """(pairs, rejects): rows with ``src_ip, dst_ip`` taken from two fields, and the other rows unchanged.

    Fields are counted from 0 after splitting at runs of ASCII white space; a
    line is accepted when both chosen fields are dotted IPv4 addresses.
    """
    if (src_field, dst_field) == (0, 1):
        return ip_pairs.split_log_lines(df, line, keep=tuple(df.columns))
    fields = line_fields(line)
    src, dst = F.get(fields, src_field), F.get(fields, dst_field)
    ok = F.coalesce(is_ipv4(src) & is_ipv4(dst), F.lit(False))
    pairs = df.where(ok).select("*", F.get(line_fields(line), src_field).alias("src_ip"),
                                F.get(line_fields(line), dst_field).alias("dst_ip"))
    return pairs, df.where(~ok)


def count_ip_pairs(df: DataFrame, src: str = "src_ip", dst: str = "dst_ip", directed: bool = True) -> DataFrame:
    """``src_ip, dst_ip, n``; with ``directed=False`` A-B and B-A merge under the lesser text."""
    return ip_pairs.count_pairs(df, src, dst) if directed else ip_pairs.count_pairs_undirected(df, src, dst)


def mean_by(df: DataFrame, value: str, keys: Sequence[str] = (), scale: int | None = None) -> DataFrame:
    """``keys, n, mean`` of the usable values of ``value`` (text or numeric)."""
    if dict(df.dtypes)[value] == "string":
        return means.mean_of_text(df, value, keys, scale)
    numeric = df.withColumn("_x", F.when(~F.isnan(F.col(value).cast("double")) &
                                         (F.abs(F.col(value).cast("double")) != float("inf")), F.col(value)))
    return means.mean_by(numeric, "_x", keys, scale)


def store_means(df: DataFrame, value: str, keys: Sequence[str], url: str, table: str,
                mode: str = "errorifexists", scale: int | None = None, **options: str) -> DataFrame:
    """Computes ``mean_by`` and writes it to the database table; returns the rows read back."""
    db = database.Database(url, dict(options))
    database.write_table(mean_by(df, value, keys, scale), db, table, mode=mode)
    return database.read_table(df.sparkSession, db, table)


def list_triangles(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``a, b, c``: every triangle of a raw edge list once (the edges are cleaned first)."""
    return graph.list_triangles(graph.clean_edges(edges, u, v))


def color_triangles(triangles: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``a, b, c, color`` for clean triangles ``a < b < c``."""
    return coloring.color_triangles(triangles, max_rounds=max_rounds)


def color_corners(triangles: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``id, color`` for the corners of clean triangles."""
    return coloring.color_corners(triangles, max_rounds=max_rounds)


def classify_triangles(triangles: DataFrame, colors: DataFrame) -> DataFrame:
    """``a, b, c, n_colors`` given vertex colors ``id, color``."""
    return mesh.corner_color_classes(triangles, colors, id_col="id")
