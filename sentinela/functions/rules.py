"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
are pushed below joins by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text rules for a COVID exam and a positive result, matched on upper-cased text.
COVID_WORD = "COVID"
POSITIVE_CONTAINS = ("POSITIVO",)
POSITIVE_PREFIXES = ("DETECTADO", "DETECTADOS ANTICORPOS", "REAGENTE", "AMOSTRA REAGENTE")
# Disclaimer that serology results may carry; a result containing it is never positive.
DISCLAIMER = "A DINÂMICA DE PRODUÇÃO DE ANTICORPOS NA COVID-19 AINDA NÃO É BEM ESTABELECIDA"

# Default parameters of the analyses.
INPATIENT_ORIGIN = "Unidades de Internação"
DEFAULT_MONTH = "2020-12"
PCR_EXAM = "covid-19 rt-pcr, swab nasofaríngeo"
SEROLOGY_EXAM = "sorologia covid-19 igm e igg, soro"

# A result is late when it arrives more than 192 hours after midnight of its collection day.
LATE_AFTER_HOURS = 192


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_covid_exam(exam_name: str | Column = "de_exame") -> Column:
    """Upper-cased exam name contains COVID; NULL for a NULL name."""
    return F.upper(col(exam_name)).contains(COVID_WORD)


def is_positive_result(result: str | Column = "de_resultado",
                       contains: tuple[str, ...] = POSITIVE_CONTAINS,
                       prefixes: tuple[str, ...] = POSITIVE_PREFIXES,
                       excluded: str = DISCLAIMER) -> Column:
    """The free-text positivity rule; NULL for a NULL result, nothing trimmed."""
    up = F.upper(col(result))
    hit = None
    for s in contains:
        term = up.contains(s)
        hit = term if hit is None else hit | term
    for p in prefixes:
        term = up.startswith(p)
        hit = term if hit is None else hit | term
    return hit & ~up.contains(excluded)


def is_positive_covid(exam_name: str | Column = "de_exame", result: str | Column = "de_resultado") -> Column:
    """A positive COVID row; false (never NULL) when either text is NULL."""
    return F.coalesce(is_covid_exam(exam_name) & is_positive_result(result), F.lit(False))


def month_start(d: str | Column = "dt_coleta") -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col(d), "month")


def week_start(d: str | Column = "dt_coleta") -> Column:
    """The Monday on or before a date; pure date arithmetic, independent of the session time zone."""
    c = col(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def month_range(month: str) -> tuple[str, str]:
    """First day of a ``yyyy-MM`` month and first day of the next, as ISO dates."""
    year, mon = (int(x) for x in month.split("-"))
    nxt = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt[0]:04d}-{nxt[1]:02d}-01"


def in_month(d: str | Column, month: str) -> Column:
    """Date within a ``yyyy-MM`` month, as a range that Parquet can push down."""
    lo, hi = month_range(month)
    c = col(d)
    return (c >= F.lit(lo).cast("date")) & (c < F.lit(hi).cast("date"))


def age_at(d: str | Column, birth_year: str | Column = "aa_nascimento") -> Column:
    """Year of a date minus the birth year; birthdays ignored."""
    return (F.year(col(d)) - col(birth_year)).cast("int")


def lag_hours(received: str | Column = "ts_recebido", collected: str | Column = "dt_coleta") -> Column:
    """Hours from midnight UTC of the collection day to the arrival instant."""
    return (F.unix_micros(col(received)) - F.unix_date(col(collected)).cast("long") * 86_400_000_000) / 3.6e9


def derived_secret(id_col: str | Column = "id_paciente", sex: str | Column = "ic_sexo",
                   birth_year: str | Column = "aa_nascimento") -> Column:
    """id, sex and birth year concatenated with NULL parts skipped."""
    return F.concat_ws("", col(id_col), col(sex), col(birth_year).cast("string"))


def rtrim_blanks(c: str | Column) -> Column:
    """Remove trailing blanks only, keeping leading blanks and inner text."""
    return F.rtrim(col(c))


def normalized_operation(c: str | Column = "operacao") -> Column:
    """Feed operation trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def is_iso_day(text: str | Column) -> Column:
    """Exactly ten characters ``yyyy-MM-dd`` naming a real calendar day; false for NULL."""
    c = col(text)
    shaped = (F.length(c) == 10) & c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.coalesce(shaped & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))
