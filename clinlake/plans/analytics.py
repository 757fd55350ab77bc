"""Population-health analyses beyond the marts.

Fact tables are reduced before they meet dimension tables: to distinct
(patient, code) pairs, to one row per patient, or to one row per encounter.
A patient with a large share of the rows is then one row among many, and
the joins that follow are balanced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions import half_up_mean, half_up_pct, minutes_between, parse_wall_clock
from clinlake.operators.cooccurrence import co_occurrence
from clinlake.operators.sequence import next_in_group, running_sum_in_group, sequence_in_group

# Bucket for events without a time: sorts after every real day.
_LAST_DAY = dt.date(9999, 12, 31)

LONG_STAY_MINUTES = 43_200


def _rank_desc(metric: str, *partition: str):
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc())
    return F.rank().over(w).cast("long")


def patient_events(encounters: DataFrame, conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """The encounters, diagnoses and prescriptions of every named patient as events."""
    return (
        encounters.select("patient_id", F.lit("encounter").alias("event_kind"),
                          F.col("encounter_id").alias("event_id"),
                          F.col("encounter_start").alias("event_time"),
                          F.col("encounter_class").alias("code"),
                          F.col("encounter_type").alias("label"))
        .unionByName(conditions.select(
            "patient_id", F.lit("condition").alias("event_kind"),
            F.col("condition_id").alias("event_id"), F.col("onset_date").alias("event_time"),
            F.col("condition_code").alias("code"),
            F.col("condition_description").alias("label")))
        .unionByName(medications.select(
            "patient_id", F.lit("medication").alias("event_kind"),
            F.col("medication_id").alias("event_id"), F.col("authored_on").alias("event_time"),
            F.col("medication_code").alias("code"), F.col("medication_name").alias("label")))
        .filter(F.col("patient_id").isNotNull()))


def patient_timeline(encounters: DataFrame, conditions: DataFrame,
                     medications: DataFrame) -> DataFrame:
    """Each patient's encounters, diagnoses and prescriptions as one numbered event list.

    Events are ordered by time (NULL last), kind and id. Numbering splits a
    patient's events by calendar day, so a patient with a huge history is
    numbered by many tasks.
    """
    events = patient_events(encounters, conditions, medications)
    day = F.coalesce(F.to_date("event_time"), F.lit(_LAST_DAY))
    seq = sequence_in_group(events, "patient_id", ["event_time", "event_kind", "event_id"], day)
    return seq.select("patient_id", "seq", "event_kind", "event_id", "event_time", "code", "label")


def _patient_codes(conditions: DataFrame) -> DataFrame:
    return (conditions.filter(F.col("condition_code").isNotNull()
                              & F.col("patient_id").isNotNull())
            .select("patient_id", "condition_code").distinct())


def condition_prevalence_by_segment(conditions: DataFrame, summary: DataFrame) -> DataFrame:
    """Prevalence of each code within each age group and each display gender of known patients."""
    labels = summary.select("patient_id", "age_group", "gender_display")
    pc = _patient_codes(conditions).join(labels, "patient_id", "inner")
    sets = [["age_group", "condition_code"], ["gender_display", "condition_code"]]
    affected = (pc.groupingSets(sets, "age_group", "gender_display", "condition_code")
                .agg(F.count(F.lit(1)).alias("affected"), F.grouping_id().alias("gid")))
    seg_sizes = (labels.groupingSets([["age_group"], ["gender_display"]],
                                     "age_group", "gender_display")
                 .agg(F.count(F.lit(1)).alias("segment_patients"), F.grouping_id().alias("g2")))

    def label(gid_col: str, age_bit: int):
        is_age = F.col(gid_col) == age_bit
        return (F.when(is_age, "age_group").otherwise("gender").alias("segment_type"),
                F.when(is_age, F.col("age_group")).otherwise(F.col("gender_display"))
                .alias("segment_value"))

    a = affected.select(*label("gid", 2), "condition_code", "affected")
    s = seg_sizes.select(*label("g2", 1), "segment_patients")
    j = a.join(s, ["segment_type", "segment_value"], "inner")
    return j.select("segment_type", "segment_value", "condition_code",
                    F.col("affected").cast("long").alias("affected_patients"),
                    F.col("segment_patients").cast("long").alias("segment_patients"),
                    half_up_pct("affected", "segment_patients").alias("prevalence_pct"))


def condition_prevalence_by_state(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Prevalence of each code within each patient state (NULL one state), ranked per state."""
    states = patients.select("patient_id", "state")
    pc = _patient_codes(conditions).join(states, "patient_id", "inner")
    affected = pc.groupBy("state", "condition_code").agg(F.count(F.lit(1)).alias("affected"))
    sizes = states.groupBy("state").agg(F.count(F.lit(1)).alias("state_patients"))
    j = affected.join(sizes, affected["state"].eqNullSafe(sizes["state"]), "inner").drop(
        sizes["state"])
    return j.select("state", "condition_code",
                    F.col("affected").cast("long").alias("affected_patients"),
                    F.col("state_patients").cast("long").alias("state_patients"),
                    half_up_pct("affected", "state_patients").alias("prevalence_pct"),
                    _rank_desc("affected", "state").alias("state_rank"))


def encounter_volume_monthly(encounters: DataFrame) -> DataFrame:
    """Per wall-clock month and raw class: visits, distinct patients, mean duration."""
    e = encounters.filter(F.col("encounter_start").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("encounter_start"), "month"))
    agg = e.groupBy("month", "encounter_class").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("p"),
        F.sum("duration_minutes").alias("s"), F.count("duration_minutes").alias("c"))
    return agg.select("month", "encounter_class", F.col("n").cast("long").alias("encounters"),
                      F.col("p").cast("long").alias("unique_patients"),
                      half_up_mean("s", "c").alias("avg_duration_minutes"))


def readmission_rate_yearly(windows: DataFrame) -> DataFrame:
    """Per calendar year of admission: stays, 30-day readmissions and the rate."""
    agg = windows.groupBy(F.year("encounter_start").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_readmitted").alias("r"))
    return agg.select("year", F.col("n").cast("long").alias("stays"),
                      F.col("r").cast("long").alias("readmitted"),
                      half_up_pct("r", "n").alias("readmission_rate_pct"))


def comorbidity_pairs(conditions: DataFrame, min_patients: int = 2) -> DataFrame:
    """Unordered pairs of codes held together by at least `min_patients` patients, with Jaccard."""
    pc = _patient_codes(conditions)
    per_code = pc.groupBy("condition_code").agg(F.count(F.lit(1)).alias("n"))
    common = per_code.filter(F.col("n") >= min_patients).select("condition_code")  # a pair is no more common than its codes
    pairs = co_occurrence(pc.join(common, "condition_code", "left_semi"), None, "patient_id", "condition_code")
    pa = per_code.select(F.col("condition_code").alias("a"), F.col("n").alias("na"))
    pb = per_code.select(F.col("condition_code").alias("b"), F.col("n").alias("nb"))
    j = pairs.filter(F.col("groups") >= min_patients).join(pa, "a").join(pb, "b")
    return j.select(F.col("a").alias("code_a"), F.col("b").alias("code_b"),
                    F.col("groups").alias("patients_both"),
                    F.col("na").cast("long").alias("patients_a"),
                    F.col("nb").cast("long").alias("patients_b"),
                    (F.col("groups") / (F.col("na") + F.col("nb") - F.col("groups")))
                    .alias("jaccard"))


def readmission_by_condition(windows: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per code: readmission rate over all stays of patients who carry it."""
    per_patient = windows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if("is_readmitted").alias("readm"))
    j = _patient_codes(conditions).join(per_patient, "patient_id", "inner")
    agg = j.groupBy("condition_code").agg(
        F.count(F.lit(1)).alias("p"), F.sum("stays").alias("s"), F.sum("readm").alias("r"))
    return agg.select("condition_code", F.col("p").cast("long").alias("patients"),
                      F.col("s").cast("long").alias("stays"),
                      F.col("r").cast("long").alias("readmitted"),
                      half_up_pct("r", "s").alias("readmission_rate_pct"))


def polypharmacy_patients(medications: DataFrame, summary: DataFrame,
                          min_drugs: int = 5) -> DataFrame:
    """Known patients with at least `min_drugs` distinct active drug codes."""
    active = medications.filter(F.col("is_active") & F.col("patient_id").isNotNull())
    agg = active.groupBy("patient_id").agg(
        F.count_distinct("medication_code").alias("drugs"), F.count(F.lit(1)).alias("rows"))
    j = agg.filter(F.col("drugs") >= min_drugs).join(
        summary.select("patient_id", "age_group", "gender_display"), "patient_id", "inner")
    return j.select("patient_id", "age_group", "gender_display",
                    F.col("drugs").cast("long").alias("active_drugs"),
                    F.col("rows").cast("long").alias("active_prescriptions"))


def co_prescribed_medications(conditions: DataFrame, medications: DataFrame,
                              k: int = 5) -> DataFrame:
    """For each diagnosis code, the drug codes most often prescribed at the same encounter."""
    c = conditions.filter(F.col("encounter_id").isNotNull()).select(
        "encounter_id", "condition_code")
    m = medications.filter(F.col("encounter_id").isNotNull()).select(
        "encounter_id", "medication_code")
    pairs = co_occurrence(c, m, "encounter_id", "condition_code", "medication_code")
    ranked = pairs.select(F.col("a").alias("condition_code"), F.col("b").alias("medication_code"),
                          F.col("groups").alias("encounters")).withColumn(
        "drug_rank", _rank_desc("encounters", "condition_code"))
    return ranked.filter(F.col("drug_rank") <= k)


def visit_gaps(encounters: DataFrame) -> DataFrame:
    """Per patient with two or more visits: visits, mean and longest gap between starts, in days."""
    e = encounters.filter(F.col("patient_id").isNotNull()
                          & F.col("encounter_start").isNotNull()).select(
        "patient_id", "encounter_id", "encounter_start")
    linked = next_in_group(e, "patient_id", ["encounter_start", "encounter_id"],
                           F.to_date("encounter_start"), ["encounter_start"])
    # Wall-clock difference of two TIMESTAMP_NTZ values: no time zone is involved.
    gap = F.timestamp_diff("MICROSECOND", F.col("encounter_start"),
                           F.col("next_encounter_start")) / F.lit(86_400e6)
    agg = linked.withColumn("gap", gap).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("max_gap_days"))
    return agg.filter(F.col("visits") >= 2).select(
        "patient_id", F.col("visits").cast("long").alias("visits"), "mean_gap_days",
        "max_gap_days")


def orphan_facts(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                 medications: DataFrame) -> DataFrame:
    """Fact rows whose patient or encounter reference matches no current parent key."""
    pkeys = patients.select(F.col("patient_id").alias("ref"))
    ekeys = encounters.select(F.col("encounter_id").alias("ref"))
    links = [("encounters", "patient", encounters, "patient_id", pkeys),
             ("conditions", "patient", conditions, "patient_id", pkeys),
             ("medications", "patient", medications, "patient_id", pkeys),
             ("conditions", "encounter", conditions, "encounter_id", ekeys),
             ("medications", "encounter", medications, "encounter_id", ekeys)]
    parts = []
    for table, link, child, col, parent in links:
        per_ref = (child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("ref"))
                   .agg(F.count(F.lit(1)).alias("rows")))
        missing = per_ref.join(parent, "ref", "left_anti")
        parts.append(missing.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).cast("long").alias("missing_ids"))
            .select(F.lit(table).alias("table_name"), F.lit(link).alias("link"),
                    "orphan_rows", "missing_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encounter_time_anomalies(encounters: DataFrame) -> DataFrame:
    """One row per current encounter and time anomaly it has, with its raw start and end text.

    `encounters` holds current bronze rows; times are typed as in the staging view.
    """
    start = parse_wall_clock("start")
    end = parse_wall_clock("end")
    dur = minutes_between(start, end)
    flags = F.array(
        F.when(start.isNull(), F.lit("missing_start")),
        F.when(F.col("end").isNotNull() & end.isNull(), F.lit("bad_end")),
        F.when(F.col("end").isNull(), F.lit("open")),
        F.when(dur < 0, F.lit("end_before_start")),
        F.when(dur > LONG_STAY_MINUTES, F.lit("long_stay")))
    return (encounters.select("encounter_id", "status", "start", "end",
                              F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"))
            .select("encounter_id", "anomaly", "status", "start", "end"))


def patient_rollup_state_age(summary: DataFrame) -> DataFrame:
    """Patients by (state, age group), per-state subtotals and a grand total, in one rollup."""
    g = summary.rollup("state", "age_group").agg(
        F.count(F.lit(1)).cast("long").alias("patient_count"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "state")
             .otherwise("total"))
    return g.select(level.alias("level"), "state", "age_group", "patient_count")


def readmission_episodes(links: DataFrame) -> DataFrame:
    """Chains of stays linked by 30-day readmissions, numbered per chain.

    A stay opens an episode unless the patient's previous stay was
    readmitted into it. Episode numbers are running sums of those openings,
    computed per day bucket, so a long history is spread over many tasks.
    """
    linked_into = (links.filter("is_readmitted")
                   .select(F.col("next_encounter_id").alias("encounter_id"))
                   .withColumn("_linked", F.lit(True)))
    stays = links.join(linked_into, "encounter_id", "left").withColumn(
        "_opens", F.when(F.col("_linked").isNull(), 1).otherwise(0))
    day = F.to_date("encounter_start")
    order = ["encounter_start", "encounter_id"]
    stays = running_sum_in_group(stays, "patient_id", order, day, F.col("_opens"), "_episode")
    stays = sequence_in_group(stays, "patient_id", order, day, "_pos")
    episodes = stays.groupBy("patient_id", "_episode").agg(
        F.min_by("encounter_id", F.col("_pos")).alias("episode_id"),
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("episode_stays"))
    j = stays.join(episodes, ["patient_id", "_episode"], "inner")
    return j.select("encounter_id", "patient_id", "episode_id",
                    (F.col("_pos") - F.col("_first") + 1).cast("long").alias("episode_seq"),
                    F.col("episode_stays").cast("long").alias("episode_stays"))


def patient_profile(summary: DataFrame, encounter_stats: DataFrame, conditions: DataFrame,
                    adherence: DataFrame, risk: DataFrame) -> DataFrame:
    """One wide row per known patient: visits, diagnoses, adherence and readmission risk."""
    codes = (_patient_codes(conditions).groupBy("patient_id")
             .agg(F.count(F.lit(1)).alias("n_codes")))
    j = (summary.select("patient_id", "age_group", "gender_display", "state")
         .join(encounter_stats.select("patient_id", "total_encounters", "first_encounter",
                                      "last_encounter"), "patient_id", "left")
         .join(codes, "patient_id", "left")
         .join(adherence.select("patient_id", "active_rate_pct", "is_adherent"),
               "patient_id", "left")
         .join(risk.select("patient_id", "readmission_count", "risk_level"), "patient_id", "left"))
    return j.select("patient_id", "age_group", "gender_display", "state",
                    F.coalesce("total_encounters", F.lit(0)).cast("long").alias("total_encounters"),
                    "first_encounter", "last_encounter",
                    F.coalesce("n_codes", F.lit(0)).cast("long").alias("conditions"),
                    "active_rate_pct", "is_adherent", "readmission_count", "risk_level")


def condition_incidence_yearly(conditions: DataFrame) -> DataFrame:
    """New patients per code and year of their first onset, with the running total per code."""
    first = (conditions.filter(F.col("patient_id").isNotNull()
                               & F.col("condition_code").isNotNull()
                               & F.col("onset_date").isNotNull())
             .groupBy("patient_id", "condition_code").agg(F.min("onset_date").alias("first")))
    per_year = first.groupBy(F.year("first").cast("long").alias("year"), "condition_code").agg(
        F.count(F.lit(1)).cast("long").alias("new_patients"))
    w = (Window.partitionBy("condition_code").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_year.select("year", "condition_code", "new_patients",
                           F.sum("new_patients").over(w).cast("long").alias("cumulative_patients"))


def medication_trend_yearly(medications: DataFrame) -> DataFrame:
    """Per authored year and drug code: prescriptions, patients, active share, rank in the year."""
    m = medications.filter(F.col("medication_code").isNotNull()
                           & F.col("authored_on").isNotNull())
    agg = m.groupBy(F.year("authored_on").cast("long").alias("year"), "medication_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("p"),
        F.count_if("is_active").alias("a"))
    return agg.select("year", "medication_code", F.col("n").cast("long").alias("prescriptions"),
                      F.col("p").cast("long").alias("patients"),
                      F.col("a").cast("long").alias("active"),
                      half_up_pct("a", "n").alias("active_rate_pct"),
                      _rank_desc("n", "year").alias("year_rank"))


# A distinct-count sketch of 2**15 registers: about 0.6% standard error, exact for small groups.
SKETCH_BITS = 15


def approx_condition_prevalence(conditions: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct patients per code and exact rows."""
    c = conditions.filter(F.col("condition_code").isNotNull() & F.col("patient_id").isNotNull())
    return c.groupBy("condition_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", bits)).cast("double").alias("est_patients"),
        F.count(F.lit(1)).cast("long").alias("occurrences"))


def approx_duration_quantiles(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per raw class (NULL one class).

    Greenwald-Khanna with rank error 1/accuracy; each result is a duration that occurs.
    """
    e = encounters.filter(F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = e.groupBy("encounter_class").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("encounter_class", F.col("n").cast("long").alias("encounters"),
                      F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"),
                      F.col("q")[2].cast("long").alias("p99"))


def length_of_stay_quantiles(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile duration per year of start and raw class (NULL one class)."""
    timed = encounters.filter(F.col("encounter_start").isNotNull() & F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    agg = timed.groupBy(F.year("encounter_start").cast("long").alias("year"), "encounter_class").agg(
        F.count(F.lit(1)).alias("encounters"), q.alias("q"))
    return agg.select("year", "encounter_class", "encounters", F.col("q")[0].alias("p50_minutes"),
                      F.col("q")[1].alias("p90_minutes"))


def approx_top_medications(medications: DataFrame, min_share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Drug codes with at least `min_share` of coded prescriptions, from one frequent-items sketch."""
    top = F.expr(f"approx_top_k(medication_code, {int(1 / min_share) + 1}, {tracked})")
    found = medications.filter(F.col("medication_code").isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top")).filter(F.col("count") >= F.col("n") * min_share).select(
        F.col("item").alias("medication_code"), F.col("count").cast("double").alias("est_prescriptions"))


def approx_monthly_active_patients(encounters: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct patients per wall-clock month of visit start, with exact visit counts."""
    e = encounters.filter(F.col("patient_id").isNotNull()
                          & F.col("encounter_start").isNotNull())
    return e.groupBy(F.trunc(F.to_date("encounter_start"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("encounters"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", bits)).cast("double").alias("est_patients"))


# Upper bounds (inclusive, in days) of the discharge-to-next-admission buckets.
INTERVAL_BUCKETS = [(7, "0-7"), (14, "8-14"), (30, "15-30"), (60, "31-60"), (90, "61-90")]


def readmission_interval_histogram(windows: DataFrame) -> DataFrame:
    """Stays per bucket of calendar days from discharge to the patient's next admission.

    Only stays with a discharge and a later stay at or after it count; the
    share of each bucket and the running share up to it show where a
    readmission window would cut.
    """
    w = windows.filter(F.col("days_to_readmission").isNotNull()
                       & (F.col("next_admission") >= F.col("encounter_end")))
    d = F.col("days_to_readmission")
    label = None
    order = None
    for i, (hi, name) in enumerate(INTERVAL_BUCKETS):
        label = F.when(d <= hi, name) if label is None else label.when(d <= hi, name)
        order = F.when(d <= hi, i) if order is None else order.when(d <= hi, i)
    label = label.otherwise("91+")
    order = order.otherwise(len(INTERVAL_BUCKETS))
    agg = w.groupBy(order.alias("bucket_order"), label.alias("days_bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    running = F.sum("n").over(Window.orderBy("bucket_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return agg.select(F.col("bucket_order").cast("long").alias("bucket_order"), "days_bucket",
                      F.col("n").cast("long").alias("stays"),
                      half_up_pct("n", total).alias("stay_pct"),
                      half_up_pct(running, total).alias("cumulative_pct"))


LONG_STAY_DAYS = 7


def length_of_stay_by_class(encounters: DataFrame) -> DataFrame:
    """Per raw class (NULL one class) and wall-clock year of start: length-of-stay figures.

    Visits with both times and a non-negative duration count: their number,
    the mean and longest duration in minutes, and how many lasted more than
    a week. All are plain aggregates, so a class of any size is one
    partial-aggregation group.
    """
    e = encounters.filter(F.col("duration_minutes") >= 0)
    agg = e.groupBy("encounter_class", F.year("encounter_start").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_minutes").alias("s"),
        F.max("duration_minutes").alias("m"),
        F.count_if(F.col("duration_minutes") > LONG_STAY_DAYS * 1440).alias("long"))
    return agg.select("encounter_class", "year", F.col("n").cast("long").alias("visits"),
                      half_up_mean("s", "n").alias("avg_duration_minutes"),
                      F.col("m").cast("long").alias("max_duration_minutes"),
                      F.col("long").cast("long").alias("week_plus_visits"))
