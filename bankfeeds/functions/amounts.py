"""Money parsing: statement amount texts, debit/credit folding, scaled values.

All money is exact ``decimal(28,6)``; nothing passes through binary floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankfeeds.functions.text import strip_unicode

MONEY = "decimal(28,6)"
CENTS = "decimal(25,2)"

# Cell texts that spreadsheet and CSV exports use for a missing value.
MISSING_MARKERS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A"]

# Optional sign, digits with at most one point, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def amount_stages(df, columns: dict[str, str], present: dict[str, Column] | None = None):
    """Parse several amount columns of ``df`` with staged projections.

    ``columns`` maps a text column to the output name; ``present`` maps a text
    column to a boolean column that is false when the file lacked it.  Adds
    ``<out>`` and ``<out>_invalid`` (see ``parse_amount``).  The stripped and
    parsed forms are computed once per value in their own projections, since
    expressions under CASE branches are not shared by the optimizer.
    """
    present = present or {}
    stripped = df.select("*", *[strip_unicode(F.col(t)).alias(f"_s_{o}") for t, o in columns.items()])
    parsed = stripped.select("*", *[
        F.when(F.col(f"_s_{o}") == "", F.lit(None)).otherwise(
            F.replace(F.col(f"_s_{o}"), F.lit(","), F.lit(""))).alias(f"_nc_{o}")
        for o in columns.values()])
    parsed = parsed.select("*", *[
        F.when(F.col(f"_nc_{o}").rlike(_NUMBER), F.col(f"_nc_{o}").try_cast(MONEY)).alias(f"_p_{o}")
        for o in columns.values()])
    outs = []
    for t, o in columns.items():
        value, invalid = _finish_amount(F.col(t), F.col(f"_s_{o}"), F.col(f"_p_{o}"),
                                        present.get(t, F.lit(True)))
        outs += [value.alias(o), invalid.alias(f"{o}_invalid")]
    temp = [f"_{k}_{o}" for o in columns.values() for k in ("s", "nc", "p")]
    return parsed.select("*", *outs).drop(*temp)


def _finish_amount(text: Column, stripped: Column, parsed: Column, present: Column):
    is_missing = text.isNull() | text.isin(MISSING_MARKERS)
    value = (F.when(~present, F.lit(0).cast(MONEY))
             .when(is_missing, F.lit(None).cast(MONEY))
             .when(stripped == "", F.lit(0).cast(MONEY))
             .otherwise(F.coalesce(parsed, F.lit(0).cast(MONEY))))
    invalid = present & ~is_missing & (stripped != "") & parsed.isNull()
    return value, F.coalesce(invalid, F.lit(False))


def parse_amount(text: Column, present: Column | bool = True) -> tuple[Column, Column]:
    """Parse one amount text; returns ``(value, invalid_flag)``.

    * column absent from the file (``present`` false): 0, valid;
    * null or a missing marker: null, valid;
    * whitespace only: 0, valid;
    * commas removed, then a plain decimal number (``1e3`` allowed): its value;
    * anything else (``1_000``, ``inf``, ``(12.00)``, ``€5``): 0, invalid.
    """
    present_col = F.lit(present) if isinstance(present, bool) else present
    stripped = strip_unicode(text)
    no_commas = F.replace(stripped, F.lit(","), F.lit(""))
    parsed = F.when(no_commas.rlike(_NUMBER), no_commas.try_cast(MONEY))
    return _finish_amount(text, stripped, parsed, present_col)


def signed_amount(debit: Column, credit: Column) -> Column:
    """Fold debit and credit into one signed amount in cents.

    A positive debit wins and turns negative; otherwise the absolute credit
    (null when the credit is null).  Rounded half to even.
    """
    raw = F.when(debit > 0, -debit).otherwise(F.abs(credit))
    return F.bround(raw, 2).cast(CENTS)


def round_cents(value: Column) -> Column:
    """Round half to even to two places as ``decimal(25,2)``."""
    return F.bround(value, 2).cast(CENTS)


def decode_scaled(unscaled: Column, scale: Column) -> Column:
    """Exact ``unscaled * 10^-scale`` from text parts; a missing part is 0.

    Built as the decimal literal ``<unscaled>E<-scale>`` so that no binary
    floating point is involved.
    """
    u = F.coalesce(strip_unicode(unscaled).try_cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    s = F.coalesce(strip_unicode(scale).try_cast("int"), F.lit(0))
    literal = F.concat(u.cast("string"), F.lit("E"), (-s).cast("string"))
    return F.coalesce(literal.try_cast(MONEY), F.lit(0).cast(MONEY))
