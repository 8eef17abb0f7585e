"""Reading numbers out of price text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of digits, dots and commas that holds at least one digit.
NUMBER_RUN = r"[0-9.,]*[0-9][0-9.,]*"
# Python's float() grammar for plain decimal text (no inf/nan words).
_PY_FLOAT = r"^(?U)\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_from_run(run: Column) -> Column:
    """One number rule for both decimal styles.

    A last dot or comma followed by exactly one or two digits that end the run
    is the decimal mark; every other dot and comma groups digits. '75,90' is
    75.9, '1,299.00' and '1.299,00' are 1299.0. No digit gives NULL.
    """
    dec = F.regexp_extract(run, r"[.,]([0-9]{1,2})$", 1)
    whole = F.regexp_replace(
        F.when(dec != "", F.regexp_replace(run, r"[.,][0-9]{1,2}$", "")).otherwise(run), r"[.,]", ""
    )
    text = F.when(dec != "", F.concat(F.when(whole == "", F.lit("0")).otherwise(whole), F.lit("."), dec)).otherwise(whole)
    return F.when(run.rlike("[0-9]"), text.try_cast("double"))


def number_from_text(text: Column) -> Column:
    """The first run of digits, dots and commas in ``text``, read by ``number_from_run``."""
    run = F.regexp_extract(text, r"[0-9.,]+", 0)
    return number_from_run(run)


def python_float(text: Column) -> Column:
    """``float(text)`` for decimal text; NULL where Python would raise."""
    return F.when(text.rlike(_PY_FLOAT), F.trim(text).try_cast("double"))


def first_decimal_run(text: Column) -> Column:
    """First run of digits and dots; '' when there is none."""
    return F.regexp_extract(text, r"[0-9.]+", 0)
