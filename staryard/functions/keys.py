"""Surrogate keys: an MD5 digest of the key columns' text forms.

A key is the lower-case hex MD5 of the UTF-8 text that joins the listed values with
``-``. A NULL value is written as the marker below, because ``concat_ws`` would
otherwise skip it and shift the other values. Each type has one fixed text form, so
the same values give the same key on any engine:

* integers and decimals in plain decimal notation (decimals keep their scale)
* dates as ``YYYY-MM-DD``, timestamps as ``YYYY-MM-DD HH:MM:SS[.ffffff]``
* booleans as ``true`` / ``false``
* doubles as the shortest decimal that reads back exactly, never with an exponent
  from 1e-4 up to 1e15 and without a trailing ``.0`` (``1``, ``103.5``, ``0.00042``);
  outside that range as ``<mantissa>e<sign><two or more digits>`` (``1e+15``, ``1e-05``)
* text unchanged

Everything is built from Spark's own functions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text written in place of a NULL value before hashing.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# Separator between the hashed values.
SEPARATOR = "-"

# Java prints doubles below 1e-3 or from 1e7 up in computerized scientific notation,
# "<d>.<digits>E<exponent>"; these groups pick it apart.
_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"

# Most significant digits a double ever needs to read back exactly.
_MAX_DIGITS = 17


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shortest_scientific(c: Column) -> Column:
    """Shortest ``d.dddE<exp>`` text that reads back as ``c`` exactly.

    Java before version 19 sometimes prints more digits than needed (``4.9E-324``,
    ``2.4784683673299232E16``), so each precision from one digit up is tried in order and
    the first that reads back exactly wins; later precisions are then skipped.
    """
    def attempt(found, digits):
        fmt = F.concat(F.lit("%."), (digits - 1).cast("string"), F.lit("e"))
        return F.coalesce(found, _let(F.printf(fmt, c), lambda t: F.when(t.cast("double") == c, t)))

    tried = F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_DIGITS)), F.lit(None).cast("string"), attempt)

    def to_java_form(t):
        mant = F.regexp_extract(t, r"^(-?[0-9](\.[0-9]+)?)e", 1)
        exp = F.regexp_extract(t, r"e([+-][0-9]+)$", 1).cast("int")
        mant = F.when(F.instr(mant, ".") == 0, F.concat(mant, F.lit(".0"))).otherwise(mant)
        return F.concat(mant, F.lit("E"), exp.cast("string"))

    return _let(tried, to_java_form)


def _double_text(c: Column) -> Column:
    """Shortest round-trip text of a double in the fixed format described above."""
    java = c.cast("string")
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    shortest = F.when(finite & (c != 0), _shortest_scientific(c)).otherwise(java)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_let(shortest, lambda s: _format(s, c)))


def _format(s: Column, c: Column) -> Column:
    """Rewrite Java-style text ``s`` of the double ``c`` into the fixed key format."""
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    n_frac = F.length(frac)
    magnitude = F.abs(c)
    # Non-negative exponent inside the plain range: move the point right by exp places.
    right = F.when(
        exp >= n_frac,
        F.concat(sign, digits, F.repeat(F.lit("0"), exp - n_frac)),
    ).otherwise(
        F.concat(sign, F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2))
    )
    # Negative exponent inside the plain range: "0." then exp - 1 zeros, then the digits.
    left = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # Outside the plain range: mantissa without a trailing ".0", exponent signed, 2+ digits.
    mantissa = F.concat(sign, lead, F.when(F.length(frac) > 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        # At least two exponent digits; lpad would cut three-digit exponents short.
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string"))).otherwise(F.abs(exp).cast("string")),
    )
    scientific = F.concat(mantissa, F.lit("e"), exp_text)
    in_plain_range = (magnitude >= F.lit(1e-4)) & (magnitude < F.lit(1e15))
    return (
        F.when(~s.rlike(_SCI), F.regexp_replace(s, r"\.0$", ""))
        .when(in_plain_range & (exp >= 0), right)
        .when(in_plain_range, left)
        .otherwise(scientific)
    )


def text_form(c: Column, data_type: T.DataType) -> Column:
    """The fixed text form of a value of ``data_type`` used in surrogate keys."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _double_text(c.cast("double"))
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(c, "SSSSSS")
        return F.when(micros == "000000", whole).otherwise(
            F.concat(whole, F.lit("."), F.regexp_replace(micros, "0+$", "")))
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def surrogate_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """MD5 surrogate key over ``columns`` of ``df``, in the order given.

    The order matters: the same values in another order give another key.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(text_form(F.col(c), fields[c]), F.lit(NULL_MARKER)) for c in columns]
    return F.md5(F.concat_ws(SEPARATOR, *parts))
