"""mapfold: batch and streaming jobs over connection logs, sensor readings and graphs.

The library is a set of plain functions over Spark DataFrames:

* ``mapfold.functions`` holds column expressions (address rules, value parsing,
  UTC calendar parts) that every job shares.
* ``mapfold.operators`` holds the data operators: address-pair counts, means,
  graph triangles, greedy coloring and mesh cleaning.
* ``mapfold.sources`` reads and writes files, versioned tables and JDBC
  databases.
* ``mapfold.streaming`` runs the streaming forms of the counting and mean jobs.
* ``mapfold.plans`` wires operators to named tables as ready-to-run jobs.
"""

__version__ = "0.1.0"
