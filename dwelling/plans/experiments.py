"""A/B experiments: assignment, event cleaning, tests and sample sizes, per experiment.

Events are deduplicated on ``event_id`` (replays are identical rows), variants are
normalised, and unusable rows are quarantined with a reason. Every statistic is a
grouped aggregation over events followed by arithmetic on one row per experiment
or segment; p-values come from the bundled Commons Math routines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwelling.functions.stats import chi2_sf, md5_is_odd, normal_quantile, normal_two_sided_p
from dwelling.functions.text import utrim

ARMS = ("control", "treatment")


def ab_assign_column(visitor: str | F.Column, salt: str | F.Column) -> F.Column:
    """'treatment' when md5(salt:visitor) is odd, else 'control'."""
    v = F.col(visitor) if isinstance(visitor, str) else visitor
    s = F.lit(salt) if isinstance(salt, str) else salt
    return F.when(md5_is_odd(F.concat(s, F.lit(":"), v)), F.lit("treatment")).otherwise(F.lit("control"))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (rows sharing an id are copies)."""
    return events.dropDuplicates(["event_id"])


def classify_events(events: DataFrame) -> DataFrame:
    """Normalised variant (NULL when unknown) and a status: valid or the quarantine reason.

    Row-wise, so it serves batch and streaming frames alike.
    """
    ev = events.withColumn("__v", F.lower(utrim("variant")))
    known = F.col("__v").isin(list(ARMS))
    status = (
        F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_variant"))
        .when(~F.coalesce(F.col("converted").isin(0, 1), F.lit(False)), F.lit("missing_outcome"))
        .otherwise(F.lit("valid"))
    )
    return ev.select(
        "event_id", "experiment", "visitor_id", "ts",
        F.when(known, F.col("__v")).alias("variant"),
        "converted", "district", status.alias("status"),
    )


def ab_clean_events(events: DataFrame) -> DataFrame:
    """Distinct events with normalised variant and a status: valid or the quarantine reason."""
    return classify_events(distinct_events(events))


def write_clean_events(clean: DataFrame, out_dir: str) -> None:
    """Write valid events and quarantined events (with reasons) to separate datasets."""
    clean.where(F.col("status") == "valid").write.parquet(f"{out_dir}/valid")
    clean.where(F.col("status") != "valid").write.parquet(f"{out_dir}/quarantine")


def ab_assign(events: DataFrame, salt: str | None = None) -> DataFrame:
    """Hash assignment of every (experiment, visitor) and agreement with the logged arm."""
    ev = distinct_events(events).withColumn("__v", F.lower(utrim("variant")))
    s = F.lit(salt) if salt is not None else F.col("experiment")
    ev = ev.withColumn("assigned", ab_assign_column("visitor_id", s))
    return ev.groupBy("experiment", "visitor_id").agg(
        F.first("assigned").alias("assigned"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("__v").isin(list(ARMS)) & (F.col("__v") != F.col("assigned"))).alias("n_mismatch"),
    )


def _arm_counts(valid: DataFrame) -> DataFrame:
    c = F.col("variant") == "control"
    t = F.col("variant") == "treatment"
    return valid.groupBy("experiment").agg(
        F.count_if(c).alias("n_control"),
        F.sum(F.when(c, F.col("converted")).otherwise(0)).cast("bigint").alias("conv_control"),
        F.count_if(t).alias("n_treatment"),
        F.sum(F.when(t, F.col("converted")).otherwise(0)).cast("bigint").alias("conv_treatment"),
    )


def ab_z_test(clean: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled two-proportion z test of conversion, treatment against control."""
    return two_proportion_test(_arm_counts(clean.where(F.col("status") == "valid")), alpha)


def two_proportion_test(arms: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The z test on rows of ``experiment, n_control, conv_control, n_treatment, conv_treatment``."""
    rc = F.try_divide(F.col("conv_control"), F.col("n_control"))
    rt = F.try_divide(F.col("conv_treatment"), F.col("n_treatment"))
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    pooled = (F.col("conv_control") + F.col("conv_treatment")) / (F.col("n_control") + F.col("n_treatment"))
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("n_control") + F.lit(1.0) / F.col("n_treatment")))
    out = arms.select(
        "experiment", "n_control", "conv_control", "n_treatment", "conv_treatment",
        rc.alias("rate_control"), rt.alias("rate_treatment"),
        F.when(both, rt - rc).alias("abs_lift"),
        F.when(both, se).alias("__se"),
    )
    z = F.when(F.col("__se").isNull(), F.lit(None)).when(F.col("__se") == 0, F.lit(0.0)).otherwise(
        F.col("abs_lift") / F.col("__se")
    )
    out = out.withColumn("z", z).withColumn("p_value", normal_two_sided_p("z"))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False))).drop("__se")


def ab_srm_check(clean: DataFrame, expected_share: float = 0.5, alpha: float = 0.05) -> DataFrame:
    """Sample-ratio chi-square (1 degree of freedom) of distinct visitors per arm."""
    valid = clean.where(F.col("status") == "valid")
    per = valid.groupBy("experiment").agg(
        F.count_distinct(F.when(F.col("variant") == "control", F.col("visitor_id"))).alias("n_control"),
        F.count_distinct(F.when(F.col("variant") == "treatment", F.col("visitor_id"))).alias("n_treatment"),
    )
    return sample_ratio_test(per, expected_share, alpha)


def sample_ratio_test(per: DataFrame, expected_share: float = 0.5, alpha: float = 0.05) -> DataFrame:
    """Add ``chi2, p_value, mismatched`` to rows that hold ``n_control`` and ``n_treatment``."""
    total = F.col("n_control") + F.col("n_treatment")
    e_t = total * F.lit(expected_share)
    e_c = total - e_t
    chi2 = F.try_divide((F.col("n_control") - e_c) ** 2, e_c) + F.try_divide((F.col("n_treatment") - e_t) ** 2, e_t)
    out = per.withColumn("chi2", chi2).withColumn("p_value", chi2_sf("chi2", F.lit(1)))
    return out.withColumn("mismatched", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def sample_size_column(p: F.Column, mde: float, alpha: float, power: float) -> F.Column:
    """Visitors per arm to detect ``mde`` from baseline ``p``; NULL unless 0 < p and p + mde < 1."""
    za = normal_quantile(1 - alpha / 2)
    zb = normal_quantile(power)
    p2 = p + F.lit(mde)
    m = (p + p2) / 2
    num = F.lit(za) * F.sqrt(2 * m * (1 - m)) + F.lit(zb) * F.sqrt(p * (1 - p) + p2 * (1 - p2))
    n = F.ceil(num * num / F.lit(mde * mde))
    return F.when((p > 0) & (p2 < 1), n).cast("bigint")


def ab_sample_size(clean: DataFrame, mde: float = 0.02, alpha: float = 0.05, power: float = 0.8,
                   by: tuple[str, ...] = ("experiment", "district")) -> DataFrame:
    """Per segment: control conversion rate and the visitors needed per arm."""
    ctrl = clean.where((F.col("status") == "valid") & (F.col("variant") == "control"))
    per = ctrl.groupBy(*by).agg(F.count(F.lit(1)).alias("n_control"), F.avg("converted").alias("p_baseline"))
    return per.withColumn("n_per_arm", sample_size_column(F.col("p_baseline"), mde, alpha, power))


def chi_square_gof(counts: DataFrame, group_cols: list[str], observed: str, expected: str,
                   alpha: float = 0.05) -> DataFrame:
    """Chi-square goodness of fit per group; expectations rescaled to the observed total.

    Needs at least 2 categories and every expectation above 0; otherwise the
    statistics are NULL.
    """
    tot = counts.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("k"),
        F.sum(observed).cast("bigint").alias("n"),
        F.sum(expected).alias("__esum"),
        F.min(expected).alias("__emin"),
    )
    j = counts.join(tot, group_cols)
    e = F.col(expected) / F.col("__esum") * F.col("n")
    stat = j.groupBy(*group_cols).agg(F.sum(F.try_divide((F.col(observed) - e) ** 2, e)).alias("__chi2"))
    out = tot.join(stat, group_cols)
    ok = (F.col("k") >= 2) & (F.col("__emin") > 0) & (F.col("n") > 0)
    dof = (F.col("k") - 1).cast("int")
    p = chi2_sf("__chi2", dof)
    return out.select(
        *group_cols, "k", "n",
        F.when(ok, F.col("__chi2")).alias("chi2"),
        F.when(ok, dof).alias("dof"),
        F.when(ok, p).alias("p_value"),
        F.coalesce(F.when(ok, p < alpha), F.lit(False)).alias("significant"),
    )


def district_uniformity(events: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per experiment, distinct events per district against a uniform mix over its districts."""
    counts = (
        distinct_events(events).where(F.col("district").isNotNull())
        .groupBy("experiment", "district").agg(F.count(F.lit(1)).alias("observed"))
        .withColumn("expected", F.lit(1.0))
    )
    return chi_square_gof(counts, ["experiment"], "observed", "expected", alpha)


def ab_experiment_report(events: DataFrame, mde: float = 0.02, alpha: float = 0.05,
                         power: float = 0.8, expected_share: float = 0.5) -> DataFrame:
    """One row per experiment: cleaning counts, sample-ratio check, z test and required sample size."""
    clean = ab_clean_events(events)
    raw = events.groupBy("experiment").agg(F.count(F.lit(1)).alias("n_raw"))
    cleaned = clean.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("status") != "valid").alias("n_quarantined")
    )
    srm = ab_srm_check(clean, expected_share, alpha).select("experiment", "n_control", "n_treatment", "mismatched")
    zt = ab_z_test(clean, alpha).select("experiment", "z", "p_value", "significant")
    need = ab_sample_size(clean, mde, alpha, power, by=("experiment",)).select(
        "experiment", F.col("n_per_arm").alias("n_per_arm_needed")
    )
    out = raw.join(cleaned, "experiment", "left").join(srm, "experiment", "left").join(
        zt, "experiment", "left").join(need, "experiment", "left")
    enough = (F.col("n_control") >= F.col("n_per_arm_needed")) & (F.col("n_treatment") >= F.col("n_per_arm_needed"))
    return out.select(
        "experiment", "n_raw", "n_events", "n_quarantined",
        F.coalesce("mismatched", F.lit(False)).alias("mismatched"), "z", "p_value",
        F.coalesce("significant", F.lit(False)).alias("significant"), "n_per_arm_needed",
        F.coalesce(enough, F.lit(False)).alias("enough_sample"),
    )


def ab_engagement_decision(events: DataFrame, within_hours: int = 24, min_visitors: int = 3841,
                           min_lift: float = 0.02, alpha: float = 0.05) -> DataFrame:
    """Decide each experiment on the share of visitors who start another valuation within ``within_hours``.

    Arms come from the assignment hash, not from the logged variant. The decision is 'wait' while arm sizes
    mismatch or an arm is small, 'treatment' for a significant lift of at least ``min_lift``, else 'control'.
    """
    at = F.unix_micros("ts")
    gap = at - F.lag(at).over(Window.partitionBy("experiment", "visitor_id").orderBy("ts"))
    soon = F.coalesce(gap <= within_hours * 3_600_000_000, F.lit(False))
    visitors = (
        distinct_events(events).select("experiment", "visitor_id", soon.alias("soon"))
        .groupBy("experiment", "visitor_id").agg(F.max("soon").alias("engaged"))
        .withColumn("arm", ab_assign_column("visitor_id", F.col("experiment")))
    )
    counts = visitors.groupBy("experiment").agg(*[
        F.count_if((F.col("arm") == arm) & extra).alias(f"{name}_{arm}")
        for arm in ARMS for name, extra in (("n", F.lit(True)), ("conv", F.col("engaged")))])
    tested = sample_ratio_test(counts, alpha=alpha).select("experiment", "mismatched").join(
        two_proportion_test(counts, alpha), "experiment")
    spread = sum(F.try_divide(F.col(f"rate_{arm}") * (1 - F.col(f"rate_{arm}")), F.col(f"n_{arm}")) for arm in ARMS)
    half = F.lit(1.959964) * F.sqrt(spread)
    decision = (
        F.when(F.col("mismatched") | (F.least("n_control", "n_treatment") < min_visitors), "wait")
        .when(F.col("significant") & (F.col("abs_lift") >= min_lift), "treatment").otherwise("control")
    )
    return tested.select(
        "experiment", "n_control", F.col("conv_control").alias("engaged_control"),
        "n_treatment", F.col("conv_treatment").alias("engaged_treatment"), "rate_control", "rate_treatment", "abs_lift",
        (F.col("abs_lift") - half).alias("ci_low"), (F.col("abs_lift") + half).alias("ci_high"),
        "p_value", "significant", "mismatched", decision.alias("decision"),
    )


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import read_table

    return read_table(spark, tables_dir, "ab_exposures")


def run_ab_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ab_assign(_events(spark, tables_dir))


def run_ab_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.session import work_dir

    clean = ab_clean_events(_events(spark, tables_dir))
    out = work_dir(spark, "ab-events")
    write_clean_events(clean, out)
    return spark.read.parquet(f"{out}/valid").unionByName(spark.read.parquet(f"{out}/quarantine"))


def run_ab_z_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ab_z_test(ab_clean_events(_events(spark, tables_dir)))


def run_ab_srm_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ab_srm_check(ab_clean_events(_events(spark, tables_dir))).select(
        "experiment", "n_control", "n_treatment", "chi2", "p_value", "mismatched"
    )


def run_ab_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ab_sample_size(ab_clean_events(_events(spark, tables_dir)))


def run_chi_square_gof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return district_uniformity(_events(spark, tables_dir))


def run_ab_engagement_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ab_engagement_decision(_events(spark, tables_dir))


def run_ab_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ab_experiment_report(_events(spark, tables_dir))

