"""Risk estimates on made-up laboratory values: a telling analyte, meaningless ones, and tables with next to nothing."""

from __future__ import annotations

import math
import random

from sentinela.functions.rules import PCR_EXAM
from sentinela.plans import risk

from .test_course import table


def results(spark, patients, telling):
    """Half of the patients are positive; analyte ``Alfa`` separates them at 4,000 if ``telling``."""
    rng = random.Random(5)
    rows = []
    for i in range(patients):
        positive = i % 2 == 0
        high = positive if telling else rng.random() < 0.5
        rows.append((i, PCR_EXAM, "Coronavírus", "Detectado" if positive else "Não detectado"))
        rows.append((i, "Hemograma", "Alfa", f"{rng.randint(4, 9) if high else rng.randint(1, 3)}.{rng.randint(100, 999)}"))
        rows += [(i, "Hemograma", f"Outro {k}", f"{rng.randint(0, 99)},5") for k in range(12) if rng.random() < 0.8]
        rows.append((i, "Hemograma", "Texto", "normal"))
    return table(spark, "exames", *[dict(id_exame=n, id_paciente=f"p{i}", de_exame=e, de_analito=a, de_resultado=r)
                                    for n, (i, e, a, r) in enumerate(rows)])


def test_a_telling_analyte_is_found(spark):
    rows = risk.covid_risk_from_labs(results(spark, 1000, True)).collect()
    assert len({r.id_paciente for r in rows}) == len(rows) == 1000
    assert all(0 < r.probabilidade < 1 and r.positivo == (int(r.id_paciente[1:]) % 2 == 0) for r in rows)
    assert sum((r.probabilidade > 0.5) == r.positivo for r in rows) >= 950


def test_meaningless_values_cost_little(spark):
    rows = risk.covid_risk_from_labs(results(spark, 1000, False)).collect()
    loss = -sum(math.log(r.probabilidade if r.positivo else 1 - r.probabilidade) for r in rows) / len(rows)
    assert loss <= 1.05 * math.log(2)


def test_few_patients_get_the_overall_share(spark):
    only = table(spark, "exames", {"id_paciente": "a", "de_exame": PCR_EXAM}, {"id_paciente": None, "de_exame": PCR_EXAM},
                 {"id_paciente": "b", "de_exame": None, "de_analito": "Alfa", "de_resultado": "1"})
    assert [tuple(r) for r in risk.covid_risk_from_labs(only).collect()] == [("a", False, 0.5)]
    assert risk.covid_risk_from_labs(only.limit(0)).count() == 0
