"""Text column functions: tokenizers with the project's splitting rules,
field access on delimited lines, and the suffix and third-character split
functions used from SQL.

Splitting follows the rule of the event code's string split: empty tokens
at the start and between adjacent separators are kept, trailing empty
tokens are dropped, a line made only of separators has no token, and an
empty line has exactly one (empty) token.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, vertical tab,
# form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
SPACE = " "


def split_keep_inner(line: Column, separator_regex: str) -> Column:
    """Split on every single separator, dropping only trailing empty tokens."""
    stripped = F.regexp_replace(line, f"{separator_regex}+\\z", "")
    return (F.when(line == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, separator_regex, -1)))


def whitespace_tokens(line: Column) -> Column:
    """Tokens split at each single ASCII whitespace character."""
    return split_keep_inner(line, ASCII_WHITESPACE)


def space_tokens(line: Column) -> Column:
    """Tokens split at each single space character only (tabs stay inside)."""
    return split_keep_inner(line, SPACE)


def suffix_concat(a: Column, b: Column | None = None) -> Column:
    """One argument: ``<a>_xx``; two arguments: ``<a>_xx_<b>_yy``; null in, null out."""
    if b is None:
        return F.concat(a, F.lit("_xx"))
    return F.concat(a, F.lit("_xx_"), b, F.lit("_yy"))


def split_on_third(s: Column) -> tuple[Column, Column]:
    """Split ``s`` on its own third character taken literally; the first two
    pieces, '' when missing.  Shorter strings give (s, '')."""
    third = F.substring(s, 3, 1)
    short = F.char_length(s) < 3
    first = F.when(short, s).otherwise(F.split_part(s, third, F.lit(1)))
    second = F.when(short, F.lit("")).otherwise(F.split_part(s, third, F.lit(2)))
    return first, second


# SQL definitions of the same functions, so they can be called by name from
# SQL queries: a scalar function with an optional second argument, a table
# function to be joined laterally, and a summing aggregate alias.
SQL_FUNCTIONS = [
    # A null argument gives null; only a missing one (the default, a character that text never holds) is left out.
    """CREATE OR REPLACE TEMPORARY FUNCTION suffix_concat(a STRING, b STRING DEFAULT chr(0))
       RETURNS STRING
       RETURN CASE WHEN b = chr(0) THEN concat(a, '_xx') ELSE concat(a, '_xx_', b, '_yy') END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION split_on_third(s STRING)
       RETURNS TABLE (piece1 STRING, piece2 STRING)
       RETURN SELECT
         CASE WHEN char_length(s) < 3 THEN s ELSE split_part(s, substring(s, 3, 1), 1) END,
         CASE WHEN char_length(s) < 3 THEN '' ELSE split_part(s, substring(s, 3, 1), 2) END""",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``suffix_concat`` and ``split_on_third`` callable from SQL."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
