"""Reading numbers and reference ranges from free text, in built-in expressions.

Results are typed the Brazilian way: a point groups thousands and a comma starts the
decimals, so ``4.000`` is four thousand and ``7,35`` seven point three five.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.rules import col

# Grouped digits come first: in an alternation, plain digits would stop at the first point.
NUMBER = r"(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+)(?:,[0-9]+)?"
_WHOLE = rf"\A{NUMBER}\z"
_BETWEEN = rf"\A({NUMBER}) a ({NUMBER})\z"
_BELOW = rf"\Ainferior a ({NUMBER})\z"


def _value(text: Column) -> Column:
    return F.translate(text, ",.", ".").cast("double")


def number(text: str | Column) -> Column:
    """The number that a text consists of; NULL for any other text, signs included."""
    t = F.trim(col(text))
    return F.when(t.rlike(_WHOLE), _value(t))


def reference_range(text: str | Column) -> tuple[Column, Column, Column]:
    """Lower limit, upper limit, and whether the upper limit itself lies outside.

    ``A a B`` includes both limits; ``Inferior a B`` has no lower one and leaves out B.
    Other texts, and ranges whose limits are the wrong way round, give three NULLs.
    """
    t = F.lower(F.trim(col(text)))
    low, high = (_value(F.nullif(F.regexp_extract(t, _BETWEEN, i), F.lit(""))) for i in (1, 2))
    below = _value(F.nullif(F.regexp_extract(t, _BELOW, 1), F.lit("")))
    return (F.when(low <= high, low), F.coalesce(F.when(low <= high, high), below),
            F.when(below.isNotNull(), F.lit(True)).when(low <= high, F.lit(False)))
