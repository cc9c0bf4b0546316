"""Ward contacts and outbreaks: hand-worked rows, random stays against plain comparisons, and one ward with most patients."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sentinela.operators.groups import connected
from sentinela.operators.intervals import join_overlapping
from sentinela.plans import contagion
from sentinela.sources import schemas, tables

from .conftest import assert_same, duck
from .test_course import day, got, positives, table


def stays(spark, *rows):
    """Inpatient outcomes: (patient, clinic, admitted, left)."""
    return table(spark, "desfechos", *[
        {"id_hospital": 1, "id_clinica": c, "id_paciente": p, "dt_atendimento": a and day(a), "dt_desfecho": b and day(b),
         "de_tipo_atendimento": "Internado "} for p, c, a, b in rows])


def test_periods_of_any_length_meet_once(spark):
    rng = random.Random(4)
    start = dt.date(2020, 1, 1)
    long = [(i, rng.choice("xy"), (a := start + dt.timedelta(rng.randrange(200))), a + dt.timedelta(int(10 ** rng.uniform(0, 3.5)))) for i in range(150)]
    long += [(150, "x", dt.date(1900, 1, 1), dt.date(9999, 12, 31)), (151, "y", start, start)]
    short = [(i, rng.choice("xy"), (a := start + dt.timedelta(rng.randrange(-20, 300))), a + dt.timedelta(rng.randrange(14))) for i in range(150)]
    found = join_overlapping(spark.createDataFrame(long, "a int, k string, de date, ate date"),
                             spark.createDataFrame(short, "b int, k string, de_b date, ate_b date"), ["k"], ("de", "ate"), ("de_b", "ate_b"), 20)
    want = [(a, b) for a, k, x, y in long for b, m, u, v in short if k == m and x <= v and u <= y]
    assert got(found.select("a", "b")) == sorted(want)


def test_long_chains_and_hubs_become_groups(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    hub = [("h50", f"h{i}") for i in range(10, 100)]
    links = spark.createDataFrame([*chain, *hub, ("z", "z"), (None, "z")], "a string, b string")
    found = dict(got(connected(links, rows_per_task=20)))
    assert found == {f"c{i:03}": "c000" for i in range(121)} | {f"h{i}": "h10" for i in range(10, 100)}
    assert connected(links.limit(0)).count() == 0


def test_contacts_share_a_ward_while_the_case_is_infectious(spark):
    exams = positives(spark, ("a", "2020-05-10"), ("b", "2020-05-25"))
    outcomes = stays(spark, ("a", 1, "2020-05-01", "2020-05-30"), ("b", 1, "2020-05-07", "2020-05-08"), ("c", 1, "2020-05-20", None),
                     ("d", 1, "2020-05-21", None), ("e", 2, "2020-05-10", None), ("f", None, "2020-05-10", None), ("g", 1, "2020-05-12", "2020-05-11"))
    assert got(contagion.inpatient_contacts(exams, outcomes)) == [
        ("a", "b", day("2020-05-08"), day("2020-05-08"), day("2020-05-25")),
        ("a", "c", day("2020-05-20"), day("2020-05-20"), None)]


def test_outbreaks_connect_patients_through_others(spark):
    exams = positives(spark, ("a", "2020-05-01"), ("b", "2020-05-12"), ("c", "2020-05-26"), ("d", "2020-05-12"), ("e", "2020-05-12"))
    outcomes = stays(spark, ("a", 1, "2020-04-28", "2020-05-05"), ("b", 1, "2020-05-05", "2020-05-20"), ("b", 2, "2020-05-20", None),
                     ("c", 2, "2020-05-25", None), ("d", 3, "2020-05-01", None), ("e", 3, "2020-05-13", None))
    assert got(contagion.hospital_outbreaks(exams, outcomes)) == [(p, "a", 3, day("2020-05-01")) for p in "abc"]


@pytest.mark.parametrize("seed", range(3))
def test_contacts_and_outbreaks_equal_comparing_all_pairs(spark, tmp_path, seed):
    rng = random.Random(seed)
    date = lambda spread: str(dt.date(2020, 6, 1) + dt.timedelta(rng.randrange(spread)))
    exams = positives(spark, *[(f"p{rng.randrange(90)}", date(250)) for _ in range(70)])
    rows = []
    for i in range(130):  # one ward takes most patients, one patient a third of the rows
        begin = date(250)
        left = rng.choice([None, str(dt.date.fromisoformat(begin) + dt.timedelta(rng.randrange(-1, 12)))]) if i % 5 == 0 else \
            str(dt.date.fromisoformat(begin) + dt.timedelta(rng.randrange(12)))
        rows.append((f"p{rng.randrange(90)}" if i % 3 else "p7", rng.choice([1, 1, 1, 2, 3, None]), begin, left))
    outcomes = stays(spark, *rows)
    for name in schemas.SCHEMAS:
        df = {"exames": exams, "desfechos": outcomes}.get(name, table(spark, name))
        tables.write_snapshot(df, str(tmp_path / f"{name}.parquet"))
    con = duck(str(tmp_path), folders=True)
    assert_same(contagion.inpatient_contacts(exams, outcomes), con.execute(contagion.INPATIENT_CONTACTS_SQL).fetchall())
    for rows_per_task in (5, 1_000_000):
        assert_same(contagion.hospital_outbreaks(exams, outcomes, rows_per_task=rows_per_task),
                    con.execute(contagion.HOSPITAL_OUTBREAKS_SQL).fetchall())
