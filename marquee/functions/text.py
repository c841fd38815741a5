"""Column functions for flat text cells: scrubbing, trimming, bounded text and run tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.unicode import nfkc_casefold


def scrub_text(c: Column) -> Column:
    """Delete escape sequences, control whitespace and double quotes from a text cell.

    In order: the two-character sequences ``\\t`` ``\\n`` ``\\r``; then real tabs, line
    feeds and carriage returns; then every double quote. Nothing replaces them. A cell
    scrubbed to nothing is NULL.
    """
    s = F.regexp_replace(c, r"\\[tnr]", "")
    s = F.translate(s, '\t\n\r"', "")
    return F.nullif(s, F.lit(""))


def trim_whitespace(c: Column) -> Column:
    """Strip Unicode whitespace (tabs and newlines included) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def bounded_text(c: Column, n: int) -> Column:
    """Cut text to at most ``n`` characters, as a ``varchar(n)`` column would."""
    return F.substring(c, 1, n)


def run_tag(run_id: Column | str, prefix: str = "refresh_") -> Column:
    """Turn a run id such as an ISO time into a table-name-safe tag: ``- : . +`` become ``_``."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    return F.concat(F.lit(prefix), F.translate(rid, "-:.+", "____"))


def normalize_title(c: Column) -> Column:
    """Compare-friendly title: Unicode NFKC, case-folded, inner white space collapsed.

    NFKC folding has no JVM built-in, so it runs as a vectorised pandas function over
    Arrow batches; the rest is native.
    """
    folded = nfkc_casefold(c)
    collapsed = F.regexp_replace(folded, r"(?U)\s+", " ")
    return trim_whitespace(collapsed)
