"""Parse cells that hold Python literals (``repr`` of lists and dicts) as nested values.

Source files store nested values the way Python prints them: single-quoted strings,
double quotes when the text holds an apostrophe, bare ``None`` / ``True`` / ``False``
and ``\\xNN`` escapes. JSON readers reject all of that, so the cell is first rewritten
into JSON with built-in column expressions only (no Python worker):

1. split the cell into tokens: whole quoted strings, bare words and everything else;
2. rewrite each token: strings are re-quoted as JSON strings, bare words get their
   JSON spelling, the rest passes through unchanged;
3. join the tokens and parse with ``from_json`` against the target schema.

A cell that still does not parse (for example one cut short) becomes NULL while the
row is kept. Everything runs inside the JVM and scales with the number of cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Tokens: a single-quoted string, a double-quoted string, a bare word, a run of other
# characters, or a lone quote (only left over when a string is cut short). Possessive
# quantifiers keep the regex engine from backtracking on very long strings.
LITERAL_TOKEN = (
    r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[A-Za-z_]++|[^'"A-Za-z_]++|['"]"""
)

# Matches an escape that is not itself escaped: an even run of backslashes before it.
_UNESCAPED = r"(?<!\\)((?:\\\\)*+)"


def _python_string_to_json(tok: Column) -> Column:
    """Re-quote one Python string token (quotes included) as a JSON string.

    Most strings hold no backslash and no double quote; they only swap their outer
    quotes, and the escape rewrites run for the rest.
    """
    inner = F.substring(tok, F.lit(2), F.length(tok) - F.lit(2))
    plain = ~(inner.contains("\\") | inner.contains('"'))
    return F.when(plain, F.concat(F.lit('"'), inner, F.lit('"'))).otherwise(_escaped_to_json(inner))


def _escaped_to_json(inner: Column) -> Column:
    # \xNN is not JSON; \u00NN means the same code point.
    inner = F.regexp_replace(inner, _UNESCAPED + r"\\x([0-9a-fA-F]{2})", "$1\\\\u00$2")
    # \UNNNNNNNN inside the Basic Multilingual Plane becomes a JSON \uNNNN.
    inner = F.regexp_replace(
        inner, _UNESCAPED + r"\\U0000([0-9a-fA-F]{4})", "$1\\\\u$2"
    )
    # Beyond that plane JSON has no single escape: the character itself takes its place.
    codes = F.array_distinct(F.regexp_extract_all(inner, F.lit(r"(?<!\\)(?:\\\\)*+\\U(00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4})"), 1))
    inner = F.when(
        inner.contains("\\U"),
        F.aggregate(
            codes, inner,
            lambda text, code: F.replace(text, F.concat(F.lit("\\U"), code), F.decode(F.unhex(code), "UTF-32")),
        ),
    ).otherwise(inner)
    # \' is not JSON; the apostrophe needs no escape inside double quotes.
    inner = F.regexp_replace(inner, _UNESCAPED + r"\\'", "$1'")
    # A bare double quote (only possible inside single quotes) must be escaped.
    inner = F.regexp_replace(inner, _UNESCAPED + '"', '$1\\\\"')
    return F.concat(F.lit('"'), inner, F.lit('"'))


def _rewrite_token(tok: Column) -> Column:
    first = F.substring(tok, 1, 1)
    last = F.substring(tok, -1, 1)
    is_string = (F.length(tok) >= 2) & (
        ((first == "'") & (last == "'")) | ((first == '"') & (last == '"'))
    )
    return (
        F.when(is_string, _python_string_to_json(tok))
        .when(tok == "None", F.lit("null"))
        .when(tok == "True", F.lit("true"))
        .when(tok == "False", F.lit("false"))
        .otherwise(tok)
    )


def python_literal_to_json(cell: Column) -> Column:
    """Rewrite a Python literal cell as JSON text; NULL stays NULL."""
    tokens = F.regexp_extract_all(cell, F.lit(LITERAL_TOKEN), 0)
    return F.array_join(F.transform(tokens, _rewrite_token), "")


def parse_python_literal(cell: Column, schema: DataType | str) -> Column:
    """Parse a Python literal cell into ``schema``.

    A bare ``None`` cell and an exactly ``nan`` cell (a missing value written by a
    data frame library) are NULL. So is a cell that is not one whole literal, or a list
    where ``schema`` is a dict and the other way round.
    """
    missing = cell.isNull() | cell.isin("None", "nan") | (F.trim(cell) == "")
    text = python_literal_to_json(cell)
    listed = (schema if isinstance(schema, str) else schema.simpleString()).lower().lstrip().startswith("array")
    first, last = "[]" if listed else "{}"
    whole = F.ltrim(text).startswith(first) & F.rtrim(text).endswith(last) & F.try_parse_json(text).isNotNull()
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE"})
    return F.when(~missing & whole, parsed)


def python_literal_as_json_text(cell: Column) -> Column:
    """Normalised JSON text holding the same values as the literal; NULL if it does not parse."""
    missing = cell.isNull() | cell.isin("None", "nan") | (F.trim(cell) == "")
    variant = F.try_parse_json(python_literal_to_json(cell))
    return F.when(missing | variant.isNull(), F.lit(None)).otherwise(F.to_json(variant))


def blind_quote_repair(cell: Column) -> Column:
    """Turn every apostrophe into a double quote, as a naive repair would.

    Cells whose text holds an apostrophe, a bare ``None`` or a ``\\x`` escape then fail
    to parse; this reproduces the behaviour of loaders that repair quotes this way.
    """
    return F.translate(cell, "'", '"')


def parse_blind_repair(cell: Column, schema: DataType | str) -> Column:
    """Parse after :func:`blind_quote_repair`; failures become NULL, as in that loader."""
    repaired = blind_quote_repair(cell)
    parsed = F.from_json(repaired, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    strict = F.when(F.try_parse_json(repaired).isNotNull(), parsed)
    return F.when(cell.isNull(), F.lit(None)).otherwise(strict)
