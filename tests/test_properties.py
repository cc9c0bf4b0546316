"""Property tests: generated feeds applied set-wise equal a one-event-at-a-time replay.

The feeds are made up by the generator; they mix valid and invalid operations, NULL
keys, same-second ties, events days apart (so the ordered scan crosses its time chunks)
and re-key chains onto free and taken keys.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentinela.plans import analyses as A
from sentinela.plans import feeds
from sentinela.sources import schemas

OPS = ["INSERT", "UPDATE", "DELETE", " update", "Delete", "UPSERT"]
BASE = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)

event = st.tuples(
    st.sampled_from(OPS),
    st.sampled_from(["a", "b", "c", "d", None]),
    st.sampled_from([None, None, "a", "b", "c", "d", "e"]),
    st.integers(0, 3),       # day
    st.integers(0, 2),       # second: ties within a day
    st.integers(1990, 1995),
)
feed_strategy = st.lists(event, min_size=1, max_size=14)
initial_strategy = st.sets(st.sampled_from(["a", "b", "c"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _norm(op):
    return op.strip(" ").upper()


def replay_patients(initial, events):
    table = {k: {"ano": 1980, "senha": f"orig-{k}"} for k in initial}
    refused = {}
    for nr, (op, k, n, _day, _sec, ano) in sorted(events, key=lambda e: (e[1][3], e[1][4], e[0])):
        op = _norm(op)
        n = n if op == "UPDATE" else None
        if op not in ("INSERT", "UPDATE", "DELETE"):
            refused[nr] = "operacao_invalida"
        elif k is None:
            refused[nr] = "chave_nula"
        elif (op == "INSERT" and k in table) or (n is not None and n in table):
            refused[nr] = "chave_existente"
        elif op != "INSERT" and k not in table:
            refused[nr] = "chave_inexistente"
        elif op == "INSERT":
            table[k] = {"ano": ano, "senha": "novo"}
        elif op == "DELETE":
            del table[k]
        else:
            row = {"ano": ano, "senha": table.pop(k)["senha"]}
            table[n if n is not None else k] = row
    return table, refused


def _patient_frames(spark, initial, events):
    patients = spark.createDataFrame(
        [(k, "F", 1980, None, None, None, None, 1, f"orig-{k}") for k in sorted(initial)], schemas.PACIENTES)
    rows = [(nr, BASE + dt.timedelta(days=day, seconds=sec), BASE, op, k, n, "F", ano, None, None, None, None, 1,
             None) for nr, (op, k, n, day, sec, ano) in events]
    return patients, spark.createDataFrame(rows, schemas.PACIENTES_MUDANCAS)


@SETTINGS
@given(initial=initial_strategy, feed=feed_strategy)
def test_patient_feed_property(spark, tmp_path_factory, initial, feed):
    events = list(enumerate(feed, start=1))
    patients, changes = _patient_frames(spark, initial, events)
    work = str(tmp_path_factory.mktemp("p"))
    verdicts, scanned = feeds.patient_event_verdicts(spark, patients, changes, f"{work}/t")
    table = feeds.patients_after_changes(spark, patients, verdicts, scanned, f"{work}/t2")
    want_table, want_refused = replay_patients(initial, events)
    got_refused = {r["nr_evento"]: r["motivo"] for r in verdicts.where(~F.col("aceito")).collect()}
    assert got_refused == want_refused
    got = {r["id_paciente"]: r for r in table.collect()}
    assert set(got) == set(want_table)
    for k, row in want_table.items():
        assert got[k]["aa_nascimento"] == row["ano"]
        if row["senha"] == "novo":
            assert got[k]["senha"].startswith("$1$")
        else:
            assert got[k]["senha"] == row["senha"]


exam_event = st.tuples(
    st.sampled_from(OPS),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(["2021-07-01", "2021-02-30", "01/07/2021", None]),
    st.integers(0, 3),
    st.integers(0, 2),
)


@SETTINGS
@given(initial=st.sets(st.sampled_from([1, 2])), feed=st.lists(exam_event, min_size=1, max_size=14))
def test_exam_feed_property(spark, initial, feed):
    exams = spark.createDataFrame([(k, "p", None, None, None, "x", None, None, None, None, 0, BASE)
                                   for k in sorted(initial)], schemas.EXAMES)
    rows = [(nr, BASE + dt.timedelta(days=day, seconds=sec), BASE + dt.timedelta(days=day), op, k,
             f"p{nr}", None, d, None, None, None, None, None, None, 0)
            for nr, (op, k, d, day, sec) in enumerate(feed, start=1)]
    changes = spark.createDataFrame(rows, schemas.EXAMES_MUDANCAS)
    verdicts = feeds.exam_event_verdicts(exams, changes)
    table = feeds.exams_after_changes(exams, verdicts)

    state = {k: "p" for k in initial}
    refused = {}
    for nr, op, k, d in sorted(((r[0], r[3], r[4], r[7]) for r in rows), key=lambda e: (rows[e[0] - 1][1], e[0])):
        op = _norm(op)
        if op not in ("INSERT", "UPDATE", "DELETE"):
            refused[nr] = "operacao_invalida"
        elif k is None:
            refused[nr] = "chave_nula"
        elif op != "DELETE" and d != "2021-07-01":
            refused[nr] = "data_invalida"
        elif op == "INSERT" and k in state:
            refused[nr] = "chave_existente"
        elif op != "INSERT" and k not in state:
            refused[nr] = "chave_inexistente"
        elif op == "DELETE":
            del state[k]
        else:
            state[k] = f"p{nr}"
    assert {r["nr_evento"]: r["motivo"] for r in verdicts.where(~F.col("aceito")).collect()} == refused
    assert {r["id_exame"]: r["id_paciente"] for r in table.collect()} == state


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.sampled_from(["pcr", "sero", "outro"]),
                          st.sampled_from(["Detectado", "não detectado", "reagente", None, "POSITIVO"])),
                min_size=1, max_size=20))
def test_intended_count_never_exceeds_literal(spark, rows):
    exams = spark.createDataFrame([(i, p, None, dt.date(2020, 12, 1), None, n, None, r, None, None, 0, BASE)
                                   for i, (p, n, r) in enumerate(rows)], schemas.EXAMES)
    literal = {r["de_exame"]: r["casos_positivos"] for r in A.positives_by_exam_literal(exams, "pcr", "sero").collect()}
    intended = {r["de_exame"]: r["casos_positivos"] for r in A.positives_by_exam(exams, ["pcr", "sero"]).collect()}
    assert all(v <= literal.get(k, 0) for k, v in intended.items())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "k1", "k2", None]),
                          st.integers(0, 40),          # day: many time chunks
                          st.sampled_from([True, False, None, None])),
                min_size=1, max_size=60))
def test_chunked_scan_equals_plain_window(spark, rows):
    from pyspark.sql import Window

    from sentinela.operators.ordered import last_set_before, time_chunk

    data = [(k, BASE + dt.timedelta(days=d, seconds=i), i, v) for i, (k, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, ts timestamp, n long, v boolean")
    got = last_set_before(df, "k", ("ts", "n"), "v", "antes", time_chunk("ts"))
    w = Window.partitionBy("k").orderBy("ts", "n").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("antes", F.when(F.col("k").isNotNull(), F.last("v", ignorenulls=True).over(w)))
    assert sorted(tuple(r) for r in got.select("n", "antes").collect()) == \
        sorted(tuple(r) for r in want.select("n", "antes").collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "k1", "k2", None]),
                          st.integers(0, 3),           # day
                          st.integers(0, 5),           # minute of the day: nested chunks
                          st.sampled_from([True, False, None, None])),
                min_size=1, max_size=60))
def test_nested_chunked_scan_equals_plain_window(spark, rows):
    from pyspark.sql import Window

    from sentinela.operators.ordered import day_and_minute, last_set_before

    data = [(k, BASE + dt.timedelta(days=d, minutes=m, microseconds=i), i, v)
            for i, (k, d, m, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, ts timestamp, n long, v boolean")
    got = last_set_before(df, "k", ("ts", "n"), "v", "antes", day_and_minute("ts"))
    w = Window.partitionBy("k").orderBy("ts", "n").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("antes", F.when(F.col("k").isNotNull(), F.last("v", ignorenulls=True).over(w)))
    assert got.columns == [*df.columns, "antes"]
    assert sorted(tuple(r) for r in got.select("n", "antes").collect()) == \
        sorted(tuple(r) for r in want.select("n", "antes").collect())
