"""String column expressions: NULL sentinels, packed id lists, measures with units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Raw text columns spell "no value" as NULL, '' or 'null' (any case, any padding).
NULL_SPELLINGS = ("", "null")

# Unit suffixes allowed after a delivery measure.
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("minutes", "minute", "mins", "min")


# White space trimmed from both ends of raw text.
WHITESPACE = " \t\n\r\f\v"


def strip_ws(c: Column) -> Column:
    """Trim white space (space, tab, line breaks) at both ends; a character-set trim,
    not a regular expression, so it stays cheap inside generated code."""
    return F.trim(c, F.lit(WHITESPACE))


def null_if_sentinel(c: Column) -> Column:
    """NULL when the text is NULL, empty or 'null' after trimming; otherwise unchanged."""
    return F.when(~F.lower(strip_ws(c)).isin(*NULL_SPELLINGS), c)


def parse_id_list(c: Column) -> Column:
    """Packed comma list such as ' 2 , 6' -> array<int> [2, 6].

    Tokens are trimmed and empty tokens skipped; order and repeats are kept. A NULL
    list gives an empty array, never NULL.
    """
    tokens = F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ","), strip_ws),
                      lambda t: t != "")
    return F.transform(tokens, lambda t: t.cast("int"))


def _strip_unit(text: Column, units: tuple[str, ...]) -> Column:
    """``text`` without one trailing unit from ``units`` (longest tried first),
    trimmed again."""
    chain = None
    for unit in sorted(units, key=len, reverse=True):
        cut = text.substr(F.lit(1), F.length(text) - F.lit(len(unit)))
        chain = (F.when(text.endswith(unit), cut) if chain is None
                 else chain.when(text.endswith(unit), cut))
    return strip_ws(chain.otherwise(text) if chain is not None else text)


NUMBER_PATTERN = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def parse_measure(c: Column, units: tuple[str, ...], what: str) -> Column:
    """Number before an optional unit suffix, as a double; sentinels give NULL.

    A non-NULL value that does not read as a number (with one of ``units``) fails the
    job through ``raise_error`` inside the same projection, so validation costs no
    extra pass over the data. Only the validation is a regular expression.
    """
    text = F.lower(strip_ws(c))
    number = _strip_unit(text, units)
    return (F.when(text.isNull() | text.isin(*NULL_SPELLINGS), F.lit(None).cast("double"))
            .when(number.rlike(NUMBER_PATTERN), number.cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))
                       .cast("double")))


def measure(df: DataFrame, name: str, units: tuple[str, ...]) -> Column:
    """Column ``name`` as a double: parsed if it is text, as it is if already a number."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_measure(F.col(name), units, name).alias(name)
    return F.col(name).cast("double").alias(name)


def parse_timestamp(c: Column, what: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text -> zone-less timestamp; sentinels give NULL and
    unreadable text fails the job."""
    text = strip_ws(c)
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return (F.when(text.isNull() | F.lower(text).isin(*NULL_SPELLINGS),
                   F.lit(None).cast("timestamp_ntz"))
            .when(well_formed, F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))
            .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))
                       .cast("timestamp_ntz")))


def norm_type(c: Column) -> Column:
    """Transaction and similar category text: trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def fold_name(c: Column) -> Column:
    """Name comparison that ignores case and trailing spaces."""
    return F.lower(F.rtrim(c))
