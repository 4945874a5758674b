"""Jobs over the raw connection log (``netlog_lines``: collector, received_at, line).

Each function takes the folder holding the tables and returns a lazy
DataFrame, except the jobs that must write files, which write them and return
what they wrote, read back.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from mapfold.operators import graph, ip_pairs
from mapfold.session import job_session, scratch_path
from mapfold.sources import files, versioned

LOG = "netlog_lines"
NUMBERED_LOG = "netlog_numbered"


def _log(spark: SparkSession, base: str) -> DataFrame:
    return files.read_table(spark, base, LOG)


def _pairs(spark: SparkSession, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ip_pairs.extract_ip_pairs(_log(spark, base), "line", keep)


def log_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Directed pair counts of the accepted log lines, without writing anything."""
    return ip_pairs.count_pairs(_pairs(spark, base))


def collector_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Directed pair counts per log collector: which collector carries which traffic."""
    pairs = _pairs(spark, base, keep=("collector",))
    return pairs.groupBy("collector", "src_ip", "dst_ip").agg(F.count(F.lit(1)).alias("n"))


def extract_ip_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted line as ``collector, received_at, src_ip, dst_ip``."""
    return _pairs(spark, base, keep=("collector", "received_at"))


def rejected_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every rejected line, exactly as stored: ``collector, received_at, line``."""
    return ip_pairs.rejected_lines(_log(spark, base).select("collector", "received_at", "line"))


def log_validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per collector: ``lines``, ``accepted``, ``rejected``."""
    return ip_pairs.validation_summary(_log(spark, base))


def top_ip_pairs(spark: SparkSession, base: str, ranks: int = 100) -> DataFrame:
    """Directed pairs of the 100 highest ranks by line count, ties kept."""
    return ip_pairs.top_pairs(ip_pairs.count_pairs(_pairs(spark, base)), ranks)


def peers_per_source(spark: SparkSession, base: str) -> DataFrame:
    """Per source: distinct destinations (``peers``) and ``lines``; scanners stand out."""
    return ip_pairs.peers_per_source(ip_pairs.count_pairs(_pairs(spark, base)))


def sources_per_destination(spark: SparkSession, base: str) -> DataFrame:
    """Per destination: distinct sources and ``lines``; floods stand out."""
    return ip_pairs.sources_per_destination(ip_pairs.count_pairs(_pairs(spark, base)))


def approx_distinct_ip_pairs(spark: SparkSession, base: str) -> DataFrame:
    """HLL estimate of the distinct directed pairs."""
    return ip_pairs.approx_distinct_pairs(_pairs(spark, base))


def approx_peers_per_source(spark: SparkSession, base: str) -> DataFrame:
    """HLL estimate of distinct destinations per source."""
    return ip_pairs.approx_peers_per_source(_pairs(spark, base))


def approx_top_ip_pairs(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Pairs holding at least 0.1% of accepted lines, with their counts."""
    return ip_pairs.heavy_pairs(_pairs(spark, base), share)


def ip_host_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Sets of three addresses that all talk to one another, ``a < b < c`` as text."""
    return graph.list_triangles(ip_pairs.host_links(_pairs(spark, base)))


DAY_COUNTS_SCHEMA = StructType([
    StructField("src_ip", StringType()),
    StructField("dst_ip", StringType()),
    StructField("n", LongType()),
    StructField("day", DateType()),
])


def ip_pair_counts_by_day(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Directed pair counts per UTC day of arrival, written as a folder partitioned by ``day``."""
    out = output_dir or scratch_path(spark, "pair-counts-by-day")
    counts = ip_pairs.count_pairs_by_day(_pairs(spark, base, keep=("received_at",)))
    # Written straight from the aggregation: each task writes its share of every day, so
    # no single task holds a whole day.
    files.write_files(counts, out, partition_by=("day",))
    return spark.read.schema(DAY_COUNTS_SCHEMA).parquet(out).select("day", "src_ip", "dst_ip", "n")


def scanner_sources(spark: SparkSession, base: str, share: float = 0.05) -> DataFrame:
    """Per UTC day of arrival, the sources that reached at least 5% of that day's destinations."""
    day_counts = ip_pairs.count_pairs_by_day(_pairs(spark, base, keep=("received_at",)))
    return ip_pairs.wide_sources(day_counts, share)


def count_log_pairs(lines: DataFrame, counts_dir: str, rejects_dir: str, line: str = "line") -> DataFrame:
    """The pair-count job on any DataFrame of raw lines.

    Writes the rejected rows unchanged to ``rejects_dir`` and the directed pair
    counts to ``counts_dir``, then returns the counts read back.
    """
    accepted, rejected = ip_pairs.split_log_lines(lines, line)
    files.write_files(rejected, rejects_dir)
    files.write_files(ip_pairs.count_pairs(accepted), counts_dir)
    return lines.sparkSession.read.parquet(counts_dir)


def ip_pair_count_job(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Raw log lines in, directed pair counts out; bad lines are set aside in their own folder.

    The lines are read with a declared one-column text schema.
    """
    out = (output_dir or scratch_path(spark, "ip-pair-count-job")).rstrip("/")
    lines = spark.read.schema(files.text_schema("line")).parquet(files.table_path(base, LOG))
    return count_log_pairs(lines, f"{out}/counts", f"{out}/rejected")


def numbered_log_pair_count_job(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Directed pair counts of a log with numbered lines; a line that was sent again counts once.

    Rejected lines are set aside once each. Copies of a line are equal, so
    they are dropped after parsing, when only the number and the addresses are left to shuffle.
    """
    out = (output_dir or scratch_path(spark, "numbered-pair-count-job")).rstrip("/")
    accepted, rejected = ip_pairs.split_log_lines(files.read_table(spark, base, NUMBERED_LOG), keep=("seq",))
    files.write_files(rejected.dropDuplicates(["seq"]), f"{out}/rejected")
    files.write_files(ip_pairs.count_pairs(accepted.dropDuplicates(["seq"])), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def missing_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Runs of line numbers that never arrived from each collector, to request them again."""
    return ip_pairs.missing_numbers(files.read_table(spark, base, NUMBERED_LOG))


def reconcile_stream(lines: DataFrame, published: DataFrame) -> DataFrame:
    """Counts that a stream has published beside those of a batch run over the same lines: ``src_ip, dst_ip, stream_n, batch_n, difference``."""
    batch = ip_pairs.count_pairs(ip_pairs.extract_ip_pairs(lines))
    return ip_pairs.compare_counts(published, batch).withColumnsRenamed({"left_n": "stream_n", "right_n": "batch_n"})


def differing_pairs(reconciled: DataFrame) -> DataFrame:
    """The pairs of ``reconcile_stream`` on which stream and batch do not agree; none, if every line was counted once."""
    return reconciled.where(F.coalesce(F.col("difference"), F.lit(1)) != 0)


def count_text_log_pairs(spark: SparkSession, text_dir: str, output_dir: str) -> DataFrame:
    """The pair-count job on a log stored as plain text files (LF line ends)."""
    out = output_dir.rstrip("/")
    lines = files.read_text_lines(spark, text_dir, column="line")
    return count_log_pairs(lines, f"{out}/counts", f"{out}/rejected")


def merge_pair_counts(lines: DataFrame, table_dir: str, batch_id: str) -> DataFrame:
    """Merges the directed pair counts of a batch of raw lines into the stored count table.

    Stored pairs get the sum, new pairs are inserted, other pairs stay; a
    batch already merged is skipped. Returns the stored table afterwards.
    """
    spark = lines.sparkSession
    counts = ip_pairs.count_pairs(ip_pairs.extract_ip_pairs(lines))
    versioned.merge(spark, table_dir, counts, batch_id, versioned.add_counts(["src_ip", "dst_ip"]))
    return versioned.read_current(spark, table_dir)


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m mapfold.plans.netlog INPUT OUTPUT`` runs the pair-count job."""
    parser = argparse.ArgumentParser(description="Count directed address pairs in raw log lines.")
    parser.add_argument("input", help="Parquet table or folder of raw log lines with a 'line' column")
    parser.add_argument("output", help="folder for counts/ and rejected/")
    parser.add_argument("--text", action="store_true", help="the input is plain text files, one line each")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or job_session()
    if args.text:
        result = count_text_log_pairs(spark, args.input, args.output)
    else:
        lines = spark.read.schema(files.text_schema("line")).parquet(args.input)
        out = args.output.rstrip("/")
        result = count_log_pairs(lines, f"{out}/counts", f"{out}/rejected")
    print(result.agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("lines")).first())


if __name__ == "__main__":
    main()
