"""Field parsing for semicolon-delimited lines.

Spark's CSV reader applies one header to all files and repairs stray quotes. Column order varies
by shop and malformed lines must be reported, so lines are split here instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# A field is either quoted, with inner quotes doubled, or contains no quotes or semicolons.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^";]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:;{_FIELD})*+\z"
# Captures the content of a field in a well-formed line, up to its terminating semicolon.
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^";]*+)"?;'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes; return null for malformed quoting."""
    terminated_line = concat(line, lit(";"))
    return when(~line.contains('"'), split(line, ";")).when(
        line.rlike(_WELL_FORMED_LINE),
        regexp_extract_all(terminated_line, lit(_FIELD_CONTENT)),
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def null_if_token(text: Column, null_tokens: Sequence[str]) -> Column:
    """Replace values that match one of ``null_tokens`` with null."""
    return when(~text.isin(*null_tokens), text)
