"""Numeric readings in vital-sign and result cells.

A blood-pressure style value is read only when the whole text is optional non-digits, one number
(digits, optionally a point and more digits) and optional non-digits, so '142 mm[Hg]' is 142 while
'130/80' (two numbers) and 'NA' are NULL rather than a guess. A BMI value drops every 'kg/m2', trims
and reads what is left as a plain decimal number
(so 'NaN', 'Infinity' or a typed literal such as '27d' are NULL, not numbers).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ccdaspark.functions.text import strip_ws

_ONE_NUMBER = r"^\D*(\d+(?:\.\d+)?)\D*$"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def bp_value(text: Column) -> Column:
    """The single number in a reading such as '142 mm[Hg]'; NULL unless exactly one number is present."""
    return F.when(text.rlike(_ONE_NUMBER), F.regexp_extract(text, _ONE_NUMBER, 1).cast("double"))


def bmi_value(text: Column) -> Column:
    """A BMI reading with its 'kg/m2' unit removed; NULL when the rest is not a number."""
    rest = strip_ws(F.replace(text, F.lit("kg/m2"), F.lit("")))
    return F.when(rest.rlike(_DECIMAL), rest.try_cast("double"))
