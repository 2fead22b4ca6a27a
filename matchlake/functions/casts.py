"""Typed access to JSON leaves.

Documents are parsed once with every scalar leaf declared as STRING, which
Spark's JSON reader fills for numbers and strings alike (``1800`` and
``"1800"`` both become ``"1800"``).  The helpers here turn that text into a
typed value the way a SQL text-to-integer cast does: optional white space,
an optional sign and decimal digits, within the range of the type.  Anything
else is *bad*: present, not null, and not castable.

Boolean leaves are declared as VARIANT so that a JSON ``true`` can be told
apart from the string ``"true"`` and an absent key from a JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def int_of(text: Column, sql_type: str = "int") -> Column:
    """Integer value of a JSON leaf read as text, NULL when absent, null or not castable.

    Spark's text-to-integer cast already follows the rule: it trims white
    space, takes an optional sign and decimal digits only, and yields NULL
    (with ``try_cast``) for anything else or out of range.
    """
    return text.try_cast(sql_type)


def bigint_of(text: Column) -> Column:
    return int_of(text, "bigint")


def bad_int(text: Column, sql_type: str = "int") -> Column:
    """True when a leaf is present and not null but does not cast to the integer type."""
    return text.isNotNull() & int_of(text, sql_type).isNull()


def bad_bigint(text: Column) -> Column:
    return bad_int(text, "bigint")


def variant_type(v: Column) -> Column:
    """Type name of a VARIANT leaf: 'BOOLEAN', 'STRING', 'BIGINT', 'VOID' for JSON null, ..."""
    return F.schema_of_variant(v)


def bool_of(v: Column) -> Column:
    """Boolean value of a VARIANT leaf; only JSON true and false count."""
    return F.when(variant_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def bad_bool(v: Column) -> Column:
    """True when a boolean leaf is present, not null, and not a JSON true or false."""
    t = variant_type(v)
    return v.isNotNull() & (t != "BOOLEAN") & (t != "VOID")


def text_state(v: Column) -> Column:
    """'absent', 'null' or 'value' for a VARIANT leaf."""
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(variant_type(v) == "VOID", F.lit("null"))
        .otherwise(F.lit("value"))
    )


def text_of(v: Column) -> Column:
    """Text of a VARIANT leaf; NULL when absent or JSON null."""
    return F.when(text_state(v) == "value", F.try_variant_get(v, "$", "string"))


def any_true(*flags: Column) -> Column:
    """OR of flags where a NULL flag counts as false."""
    out = F.lit(False)
    for f in flags:
        out = out | F.coalesce(f, F.lit(False))
    return out
