"""Risk models trained and scored with Spark ML.

Features are built with DataFrame aggregations and windows, so they scale
with the tables; training and scoring are Spark ML pipelines. Patients are
split into training and held-out sets by a hash of their id, which keeps
every stay of one patient on one side and makes the split reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions import age_group, age_years, gender_display
from clinlake.operators.sequence import running_sum_in_group
from clinlake.plans.marts import int_medication_adherence
from clinlake.session import cut_lineage

HOLDOUT_BUCKETS = 5
# Adherence is learned from what was known on this day and observed after it.
ADHERENCE_CUTOFF = dt.date(2023, 1, 1)


def _holdout(patient_id) -> F.Column:
    return F.pmod(F.xxhash64(patient_id), F.lit(HOLDOUT_BUCKETS)) == 0


def _pipeline(numeric: list[str], label: str) -> Pipeline:
    idx = StringIndexer(inputCols=["gender_display", "age_group"],
                        outputCols=["_g_idx", "_a_idx"], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["_g_idx", "_a_idx"], outputCols=["_g_vec", "_a_vec"],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=numeric + ["_g_vec", "_a_vec"], outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def _first_before(stays: DataFrame, events: DataFrame, code: str, at: str, name: str) -> DataFrame:
    """Per stay, how many different codes its patient had for the first time before it began.

    One time-ordered stream of first events and stays per patient, and a
    running count of the events; no stay is paired with a patient's events.
    """
    known = F.col("patient_id").isNotNull() & F.col(code).isNotNull() & F.col(at).isNotNull()
    first = events.filter(known).groupBy("patient_id", code).agg(F.min(at).alias("t"))
    stream = (first.select("patient_id", "t", F.lit(1).alias("_kind"),
                           F.lit(None).cast("string").alias("encounter_id"))
              .unionByName(stays.select("patient_id", F.col("encounter_start").alias("t"),
                                        F.lit(0).alias("_kind"), "encounter_id")))
    # At equal times a stay sorts before the event: only earlier events count.
    counted = running_sum_in_group(stream, "patient_id", ["t", "_kind", "encounter_id"],
                                   F.to_date("t"), F.col("_kind"), "_events")
    return counted.filter(F.col("_kind") == 0).select(
        "encounter_id", F.col("_events").cast("double").alias(name))


def _person(on) -> list[F.Column]:
    """Age on a day, its band and the gender label, for rows joined to their patient."""
    age = age_years("birth_date", on)
    return [F.coalesce(age.cast("double"), F.lit(-1.0)).alias("age"),
            F.when(age.isNull(), "unknown").otherwise(age_group(age)).alias("age_group"),
            gender_display("gender").alias("gender_display")]


def readmission_features(links: DataFrame, patients: DataFrame, conditions: DataFrame,
                         medications: DataFrame) -> DataFrame:
    """Per inpatient stay: what was known at discharge about the patient.

    Prior stays and prior readmissions come from running sums per patient;
    diagnoses and drugs count only if first dated before the stay, and the
    age is that at admission. A stay without a discharge has no outcome yet:
    its label is NULL.
    """
    order = ["encounter_start", "encounter_id"]
    day = F.to_date("encounter_start")
    readmitted = F.col("is_readmitted").cast("int")
    s = running_sum_in_group(links, "patient_id", order, day, F.lit(1), "_n")
    s = running_sum_in_group(s, "patient_id", order, day, readmitted, "_r")
    dx = _first_before(links, conditions, "condition_code", "onset_date", "prior_diagnoses")
    rx = _first_before(links, medications, "medication_code", "authored_on", "prior_drugs")
    return (s.join(dx, "encounter_id", "left").join(rx, "encounter_id", "left")
            .join(patients.select("patient_id", "birth_date", "gender"), "patient_id", "left")
            .select("encounter_id", "patient_id",
                    (F.col("_n") - 1).cast("double").alias("prior_stays"),
                    (F.col("_r") - readmitted).cast("double").alias("prior_readmissions"),
                    F.coalesce(F.datediff(F.to_date("encounter_end"), day), F.lit(-1))
                    .cast("double").alias("length_of_stay_days"),
                    F.coalesce("prior_diagnoses", F.lit(0.0)).alias("prior_diagnoses"),
                    F.coalesce("prior_drugs", F.lit(0.0)).alias("prior_drugs"), *_person(day),
                    F.when(F.col("encounter_end").isNotNull(), readmitted.cast("double"))
                    .alias("label")))


def _fit_and_score(features: DataFrame, numeric: list[str], key_cols: list[str]) -> DataFrame:
    """Train on the labelled rows of training patients and score every row."""
    features = cut_lineage(features)  # fitting reads them many times
    train = features.filter(~_holdout(F.col("patient_id")) & F.col("label").isNotNull())
    model = _pipeline(numeric, "label").fit(train)
    scored = model.transform(features)
    return scored.select(*key_cols, F.col("label").cast("boolean").alias("actual"),
                         vector_to_array("probability")[1].alias("score"),
                         (F.col("prediction") == 1).alias("predicted"),
                         _holdout(F.col("patient_id")).alias("held_out"))


def readmission_risk_model(links: DataFrame, patients: DataFrame, conditions: DataFrame,
                           medications: DataFrame) -> DataFrame:
    """Scores every inpatient stay with its modelled chance of a 30-day readmission.

    Returns encounter_id, patient_id, actual (the observed flag, NULL for a stay
    without a discharge), score, predicted and held_out (whether the stay's
    patient was kept out of training).
    """
    f = readmission_features(links, patients, conditions, medications)
    numeric = ["prior_stays", "prior_readmissions", "length_of_stay_days", "prior_diagnoses",
               "prior_drugs", "age"]
    return _fit_and_score(f, numeric, ["encounter_id", "patient_id"])


def adherence_features(medications: DataFrame, patients: DataFrame, conditions: DataFrame,
                       cutoff: dt.date = ADHERENCE_CUTOFF) -> DataFrame:
    """Per patient: history before the cut-off day, and adherence over later prescriptions.

    The label is 1 below the adherence threshold, and NULL for patients
    without a later prescription.
    """
    day = F.lit(cutoff)
    rx = medications.filter(F.col("authored_on") < day).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_rx"), F.count_distinct("medication_code").alias("n_drugs"))
    dx = conditions.filter(F.col("onset_date") < day).groupBy("patient_id").agg(
        F.count_distinct("condition_code").alias("n_dx"))
    later = int_medication_adherence(medications.filter(F.col("authored_on") >= day))
    return (patients.join(rx, "patient_id", "left").join(dx, "patient_id", "left")
            .join(later.select("patient_id", "is_adherent"), "patient_id", "left")
            .select("patient_id",
                    F.coalesce("n_rx", F.lit(0)).cast("double").alias("prescriptions"),
                    F.coalesce("n_drugs", F.lit(0)).cast("double").alias("distinct_drugs"),
                    F.coalesce("n_dx", F.lit(0)).cast("double").alias("diagnoses"),
                    *_person(day), (~F.col("is_adherent")).cast("double").alias("label")))


def adherence_risk_model(medications: DataFrame, patients: DataFrame, conditions: DataFrame,
                         cutoff: dt.date = ADHERENCE_CUTOFF) -> DataFrame:
    """Scores every patient for falling below the adherence threshold after the cut-off day.

    Returns patient_id, actual (below the threshold; NULL without later
    prescriptions), score, predicted and held_out.
    """
    f = adherence_features(medications, patients, conditions, cutoff)
    return _fit_and_score(f, ["prescriptions", "distinct_drugs", "diagnoses", "age"], ["patient_id"])


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out patients' known outcomes."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y")
    test = scored.filter("held_out and actual is not null").select("score", F.col("actual").cast("double").alias("y"))
    return ev.evaluate(test)


def care_use(profile: DataFrame, risk: DataFrame, adherence: DataFrame) -> DataFrame:
    """Per known patient: age, visits, inpatient stays, different diagnoses and different drugs."""
    return (profile.select("patient_id", F.col("total_encounters").alias("visits"), "conditions")
            .join(risk.select("patient_id", "age_years", F.col("total_admissions").alias("stays")), "patient_id")
            .join(adherence.select("patient_id", F.col("unique_medications").alias("drugs")), "patient_id", "left")
            .select("patient_id", "age_years", "visits", "stays", "conditions", F.coalesce("drugs", F.lit(0)).cast("long").alias("drugs")))


def patient_segments(patients: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """Groups patients into k segments of similar age and care use (k-means on scaled features).

    Counts enter as ln(1 + x), and the mean age stands in for a missing one.
    Writes the patients, the segments' sizes and means, and the model for
    scoring new patients to `folder`.
    """
    spark, counts = patients.sparkSession, ["visits", "stays", "conditions", "drugs"]
    patients.write.parquet(f"{folder}/patients")
    patients = spark.read.parquet(f"{folder}/patients")
    features = patients.withColumns({"_age": F.col("age_years").cast("double"), **{f"_{c}": F.log1p(c) for c in counts}})
    model = Pipeline(stages=[
        Imputer(inputCols=["_age"], outputCols=["_known_age"]),
        VectorAssembler(inputCols=["_known_age", *[f"_{c}" for c in counts]], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(k=k, maxIter=200, tol=1e-6, seed=7, predictionCol="_segment")]).fit(features)
    model.save(f"{folder}/model")
    scored = model.transform(features).select(*patients.columns, (F.col("_segment") + 1).cast("long").alias("segment"))
    scored.write.parquet(f"{folder}/segments")
    scored = spark.read.parquet(f"{folder}/segments")
    (scored.groupBy("segment").agg(F.count(F.lit(1)).alias("patients"), *[F.avg(c).alias(f"mean_{c}") for c in ["age_years", *counts]])
     .write.parquet(f"{folder}/segment_means"))
    return scored
