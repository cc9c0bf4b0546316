"""How likely a tested patient is COVID-positive, judged from routine laboratory values.

Decision trees learn from the patients' average value of each analyte.  Patients are
dealt into folds, and those of a fold are judged by a tree that learned from the other
folds only, so nobody's own result has a part in the estimate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.measures import number
from sentinela.functions.rules import is_covid_exam, is_positive_covid
from sentinela.sources.tables import new_run_dir, write_snapshot

#: Results are never negative, so this value tells that an analyte was not measured.
NOT_MEASURED = -1.0
#: Patients that the overall share counts for in every leaf, so that no estimate reaches 0 or 1.
PRIOR_PATIENTS = 5


def patient_levels(exams: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Each patient with a COVID exam: ``positivo``, and ``valores``, the average of each analyte in all other exams.

    Analytes measured in fewer than ``least_share`` of the patients are left out.  Those that stay number at most
    the analytes measured per patient divided by that share, whatever the number of patients.
    """
    covid = F.coalesce(is_covid_exam(), F.lit(False))
    known = exams.where("id_paciente IS NOT NULL")
    tested = known.where(covid).groupBy("id_paciente").agg(F.bool_or(F.coalesce(is_positive_covid(), F.lit(False))).alias("positivo"))
    levels = (known.where(~covid & F.col("de_analito").isNotNull()).withColumn("_valor", number("de_resultado")).where("_valor IS NOT NULL")
              .groupBy("id_paciente", "de_analito").agg(F.avg("_valor").alias("_valor")))
    by_patient = levels.groupBy("id_paciente").agg(F.map_from_entries(F.collect_list(F.struct("de_analito", "_valor"))).alias("_niveis"))
    patients = write_snapshot(tested.join(by_patient, "id_paciente", "left"), new_run_dir(exams.sparkSession, "patient-levels"))
    measured = patients.select(F.explode(F.map_keys("_niveis")).alias("analito")).groupBy("analito").count()
    names = sorted(r["analito"] for r in measured.where(F.col("count") >= least_share * patients.count()).collect())
    values = F.transform(F.array(*map(F.lit, names)).cast("array<string>"),
                         lambda name: F.coalesce(F.try_element_at("_niveis", name), F.lit(NOT_MEASURED)))
    return patients.select("id_paciente", "positivo", F.concat(F.array(F.lit(0.0)), values).alias("valores"))


def covid_risk_from_labs(exams: DataFrame, folds: int = 5) -> DataFrame:
    """Every patient with a COVID exam: whether any was positive, and the probability estimated from other results.

    A leaf holds at least a tenth of the patients, and a split must gain more than the best of many
    meaningless ones would; where no analyte tells anything, everyone gets the overall share.
    """
    patients = patient_levels(exams).select("id_paciente", "positivo", F.col("positivo").cast("double").alias("_classe"),
                                            array_to_vector("valores").alias("_valores"),
                                            F.pmod(F.xxhash64("id_paciente"), F.lit(folds)).cast("int").alias("_parte"))
    counts = {r["_parte"]: (r["n"], r["p"]) for r in patients.groupBy("_parte").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("positivo").alias("p")).collect()}  # one row per fold

    def judged(fold: int) -> DataFrame:
        total, positive = (sum(c[i] for part, c in counts.items() if part != fold) for i in (0, 1))
        share = (positive + 1) / (total + 2)
        mine = patients.where(F.col("_parte") == fold)
        estimate: Column = F.lit(share)
        if 0 < positive < total:
            tree = DecisionTreeClassifier(featuresCol="_valores", labelCol="_classe", rawPredictionCol="_folha", maxDepth=4, maxBins=64,
                                          minInstancesPerNode=-(-total // 10), minInfoGain=min(75 / total, 0.1), seed=1)
            mine = tree.fit(patients.where(F.col("_parte") != fold)).transform(mine)
            leaf = vector_to_array("_folha")
            estimate = (leaf[1] + PRIOR_PATIENTS * share) / (leaf[0] + leaf[1] + PRIOR_PATIENTS)
        return mine.select("id_paciente", "positivo", estimate.alias("probabilidade"))

    return reduce(DataFrame.union, map(judged, range(folds)))
