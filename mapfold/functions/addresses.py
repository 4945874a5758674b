"""The address rule for raw connection-log lines.

A line is split into fields at runs of ASCII white space (space, tab, LF, VT,
FF, CR), with leading and trailing white space ignored. It is accepted when its
first two fields are dotted IPv4 addresses: four ASCII-decimal octets from 0 to
255 without a leading zero, joined by single dots and nothing else. The two
fields are the source and destination address, exactly as written.

Everything here is a Java regular expression run by Spark's own
``regexp_extract`` / ``rlike``, so the rule stays inside generated code.
``\\z`` is used for "end of text": Java's ``$`` would also match before a final
line terminator such as U+2028, which is not one of the separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate fields.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# One octet, 0 to 255, with no leading zero ("0" itself is allowed).
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"

# A whole dotted IPv4 address.
IPV4 = f"{OCTET}(?:\\.{OCTET}){{3}}"

# The first two fields of a line, both IPv4, and the white space between them in group 1.
LEADING_PAIR_TEXT = f"^{WHITESPACE}*({IPV4}{WHITESPACE}+{IPV4})(?:{WHITESPACE}|\\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_pair(line: Column | str) -> tuple[Column, Column]:
    """(src_ip, dst_ip) of a line; both are NULL when the line is rejected.

    One regular expression finds both addresses; splitting that one match
    gives the two, so the line is scanned once per use (Spark evaluates the
    shared expression once per row).
    """
    # regexp_extract gives '' when there is no match; a matched pair is never empty.
    both = F.nullif(F.regexp_extract(_col(line), LEADING_PAIR_TEXT, 1), F.lit(""))
    parts = F.split(both, f"{WHITESPACE}+")
    return F.get(parts, 0), F.get(parts, 1)


def leading_pair_text(line: Column | str) -> Column:
    """An array with the two addresses of an accepted line as they stand there, empty for a rejected one.

    Exploding it filters and extracts with a single match of the expression.
    """
    return F.regexp_extract_all(_col(line), F.lit(LEADING_PAIR_TEXT), F.lit(1))


def is_ipv4(text: Column | str) -> Column:
    """True when the whole text is one dotted IPv4 address (NULL stays NULL)."""
    return _col(text).rlike(f"^{IPV4}\\z")


def line_fields(line: Column | str) -> Column:
    """The fields of a line as an array, split at runs of ASCII white space."""
    trimmed = F.regexp_replace(_col(line), f"^{WHITESPACE}+|{WHITESPACE}+\\z", "")
    return F.split(trimmed, f"{WHITESPACE}+")
