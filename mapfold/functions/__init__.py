"""Column expressions shared by the jobs; all are Spark built-ins, evaluated in the JVM."""

from mapfold.functions.addresses import (
    IPV4,
    LEADING_PAIR_TEXT,
    OCTET,
    WHITESPACE,
    is_ipv4,
    leading_pair,
    line_fields,
)

__all__ = [
    "IPV4",
    "LEADING_PAIR_TEXT",
    "OCTET",
    "WHITESPACE",
    "is_ipv4",
    "leading_pair",
    "line_fields",
]
