"""Model inputs: population, repeatable splits, category vocabularies, target encodings.

Everything fitted (vocabularies, encodings) is a long table ``(column_name, value,
…)`` produced by grouped aggregation and applied by joins, never a dictionary on
the Spark driver. Splits and folds hash the listing id with a salt, so a listing's
side does not depend on partitioning, row order or the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwelling import config
from dwelling.functions.stats import md5_bucket, md5_unit, salted

CATEGORY_COLUMNS = ("district", "bizcircle", "renovation")
FEATURE_COLUMNS = (
    "area_sqm", "rooms", "halls", "halls_per_room", "total_floors", "floor_ordinal",
    "building_age", "age_missing", "dir_south", "dir_north", "dir_east", "dir_west",
    "dir_count", "district", "bizcircle", "renovation", "te_community", "te_bizcircle",
)


def modelling_population(listings: DataFrame, city: str = config.MODEL_CITY) -> DataFrame:
    """Listings of ``city`` with a known unit price; a NULL business area becomes 未知."""
    return listings.where((F.col("city") == city) & F.col("unit_price").isNotNull()).withColumn(
        "bizcircle", F.coalesce(F.col("bizcircle"), F.lit(config.UNKNOWN))
    )


def random_split(population: DataFrame, test_share: float = 0.2, salt: str = "split") -> DataFrame:
    """``is_test`` per listing: md5 of ``salt:hhid`` as a fraction below ``test_share``."""
    return population.withColumn("is_test", md5_unit(salted(salt, "hhid")) < F.lit(test_share))


def time_split(
    population: DataFrame,
    train_until: str = config.TIME_TRAIN_UNTIL,
    test_from: str = config.TIME_TEST_FROM,
    excluded: tuple[str, ...] = config.TIME_EXCLUDED_DATES,
    min_test: int = config.TIME_MIN_TEST,
) -> DataFrame:
    """Out-of-time split on ``last_seen``; fails when the test side has fewer than ``min_test`` rows."""
    seen = F.col("last_seen")
    side = (
        F.when(seen <= F.lit(train_until).cast("date"), F.lit("train"))
        .when((seen >= F.lit(test_from).cast("date")) & ~seen.isin([F.lit(d).cast("date") for d in excluded]),
              F.lit("test"))
    )
    out = population.withColumn("side", side).where(F.col("side").isNotNull())
    n_test = out.where(F.col("side") == "test").count()
    if n_test < min_test:
        raise ValueError(f"out-of-time test side has {n_test} rows, fewer than {min_test}")
    return out


def _long_categories(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, value)")


def fit_category_vocab(train: DataFrame, min_count: int = config.VOCAB_MIN_COUNT,
                       columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Per column, values seen at least ``min_count`` times in code-point order, then the rare bucket.

    ``n`` of the rare bucket counts the training rows it absorbs (NULLs included).
    """
    counts = _long_categories(train, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.where(
        F.col("value").isNotNull() & (F.col("value") != config.RARE_CATEGORY) & (F.col("n") >= min_count)
    )
    ranked = kept.withColumn(
        "position",
        (F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1).cast("int"),
    )
    rare = counts.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull() | (F.col("value") == config.RARE_CATEGORY)
                     | (F.col("n") < min_count), F.col("n")).otherwise(0)).alias("n"),
        F.count_if(F.col("value").isNotNull() & (F.col("value") != config.RARE_CATEGORY)
                   & (F.col("n") >= min_count)).cast("int").alias("position"),
    ).select("column_name", F.lit(config.RARE_CATEGORY).alias("value"), "position", F.col("n").cast("bigint"))
    return ranked.select("column_name", "value", "position", "n").unionByName(rare)


def fit_target_encoding(train: DataFrame, target: str = "unit_price",
                        smoothing: float = config.ENCODING_SMOOTHING,
                        columns: tuple[str, ...] = config.ENCODED_COLUMNS) -> DataFrame:
    """Smoothed target mean per value: (sum + k·prior) / (n + k); value NULL holds the prior."""
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = train.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, value)", f"`{target}` as y")
    stats = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s")
    )
    prior = train.agg(F.avg(target).alias("prior"), F.count(F.lit(1)).alias("n_all"))
    enc = stats.crossJoin(F.broadcast(prior)).select(
        "column_name", "value", "n",
        ((F.col("s") + F.lit(smoothing) * F.col("prior")) / (F.col("n") + F.lit(smoothing))).alias("encoding"),
    )
    cols = F.array(*[F.lit(c) for c in columns])
    priors = prior.select(
        F.explode(cols).alias("column_name"), F.lit(None).cast("string").alias("value"),
        F.col("n_all").alias("n"), F.col("prior").alias("encoding"),
    )
    return enc.unionByName(priors)


def cross_fold_encodings(train: DataFrame, folds: int = 5, target: str = "unit_price",
                         smoothing: float = config.ENCODING_SMOOTHING, salt: str = "fold",
                         columns: tuple[str, ...] = config.ENCODED_COLUMNS) -> DataFrame:
    """Target encodings fitted without each fold, for all folds in one pass.

    Per (column, value) the totals minus that fold's own sums give the
    out-of-fold statistics; the prior is likewise the out-of-fold mean.
    """
    with_fold = train.withColumn("fold", md5_bucket(salted(salt, "hhid"), folds))
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = with_fold.selectExpr("fold", f"stack({len(columns)}, {stack}) as (column_name, value)", f"`{target}` as y")
    per_fold = long.where(F.col("value").isNotNull()).groupBy("column_name", "value", "fold").agg(
        F.count(F.lit(1)).alias("nf"), F.sum("y").alias("sf")
    )
    totals = per_fold.groupBy("column_name", "value").agg(F.sum("nf").alias("nt"), F.sum("sf").alias("st"))
    fold_ids = train.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    prior_fold = with_fold.groupBy("fold").agg(F.count(F.lit(1)).alias("pn"), F.sum(target).alias("ps"))
    prior_all = with_fold.agg(F.count(F.lit(1)).alias("an"), F.sum(target).alias("as_"))
    priors = (
        fold_ids.join(prior_fold, "fold", "left").crossJoin(prior_all)
        .select("fold", (F.col("an") - F.coalesce("pn", F.lit(0))).alias("n"),
                F.try_divide(F.col("as_") - F.coalesce("ps", F.lit(0.0)),
                             F.col("an") - F.coalesce("pn", F.lit(0))).alias("prior"))
    )
    grid = totals.crossJoin(F.broadcast(fold_ids))
    oof = grid.join(per_fold.select("column_name", "value", "fold", "nf", "sf"),
                    ["column_name", "value", "fold"], "left").select(
        "fold", "column_name", "value",
        (F.col("nt") - F.coalesce("nf", F.lit(0))).alias("n"),
        (F.col("st") - F.coalesce("sf", F.lit(0.0))).alias("s"),
    ).where(F.col("n") > 0)
    enc = oof.join(F.broadcast(priors.select("fold", "prior")), "fold").select(
        "fold", "column_name", "value", "n",
        ((F.col("s") + F.lit(smoothing) * F.col("prior")) / (F.col("n") + F.lit(smoothing))).alias("encoding"),
    )
    cols = F.array(*[F.lit(c) for c in columns])
    prior_rows = priors.select(
        "fold", F.explode(cols).alias("column_name"), F.lit(None).cast("string").alias("value"),
        "n", F.col("prior").alias("encoding"),
    )
    return enc.unionByName(prior_rows)


def fold_of(df: DataFrame, folds: int = 5, salt: str = "fold", key: str = "hhid") -> DataFrame:
    return df.withColumn("fold", md5_bucket(salted(salt, key), folds))


def fold_categories(df: DataFrame, vocab: DataFrame, columns: tuple[str, ...] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace values outside the vocabulary (NULL included) with the rare bucket."""
    out = df
    for c in columns:
        known = vocab.where(F.col("column_name") == c).select(F.col("value").alias(f"__v_{c}")).distinct()
        out = out.join(known, out[c] == known[f"__v_{c}"], "left").withColumn(
            c, F.coalesce(F.col(f"__v_{c}"), F.lit(config.RARE_CATEGORY))
        ).drop(f"__v_{c}")
    return out


def apply_target_encoding(df: DataFrame, encodings: DataFrame,
                          columns: tuple[str, ...] = config.ENCODED_COLUMNS) -> DataFrame:
    """Add ``te_<column>``: the value's encoding, else the prior (unseen or NULL values)."""
    out = df
    for c in columns:
        enc = encodings.where(F.col("column_name") == c)
        values = enc.where(F.col("value").isNotNull()).select(
            F.col("value").alias(f"__k_{c}"), F.col("encoding").alias(f"__e_{c}"))
        prior = enc.where(F.col("value").isNull()).select(F.col("encoding").alias(f"__p_{c}"))
        src = F.col(c) if c in df.columns else F.lit(None).cast("string")
        out = (
            out.withColumn(f"__src_{c}", src)
            .join(values, F.col(f"__src_{c}") == F.col(f"__k_{c}"), "left")
            .crossJoin(F.broadcast(prior))
            .withColumn(f"te_{c}", F.coalesce(F.col(f"__e_{c}"), F.col(f"__p_{c}")))
            .drop(f"__k_{c}", f"__e_{c}", f"__p_{c}", f"__src_{c}")
        )
    return out


def base_features(df: DataFrame, reference_year: int = config.REFERENCE_YEAR) -> DataFrame:
    """Derived numeric features: halls per room, building age and its missing flag."""
    return df.withColumns({
        "halls_per_room": F.col("halls") / F.greatest(F.col("rooms"), F.lit(1)),
        "building_age": F.lit(reference_year) - F.col("build_year"),
        "age_missing": F.col("build_year").isNull().cast("int"),
    })


def build_features(df: DataFrame, vocab: DataFrame, encodings: DataFrame, key: str = "hhid",
                   label: str | None = "unit_price") -> DataFrame:
    """Feature rows in a fixed column order with rare categories folded and encodings attached."""
    raw = apply_target_encoding(base_features(df), encodings)
    folded = fold_categories(raw, vocab)
    cols = [key, *FEATURE_COLUMNS]
    if label:
        return folded.select(*cols, F.col(label).alias("label"))
    return folded.select(*cols)


def _pop(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dwelling.sources.tables import TableSet

    return modelling_population(TableSet(spark, tables_dir).listings)


def run_modelling_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pop(spark, tables_dir).select(
        "hhid", "district", "bizcircle", "community", "unit_price", "area_sqm", "rooms", "halls",
        "build_year", "last_seen",
    )


def run_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_split(_pop(spark, tables_dir)).select("hhid", "is_test")


def run_time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_split(_pop(spark, tables_dir), train_until="2023-09-30", test_from="2024-01-01",
                      min_test=100).select("hhid", "last_seen", "side")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_split(_pop(spark, tables_dir)).where(~F.col("is_test"))


def run_fit_category_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_category_vocab(training_rows(spark, tables_dir))


def run_fit_target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_target_encoding(training_rows(spark, tables_dir))


def run_cross_fold_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_fold_encodings(training_rows(spark, tables_dir))


def run_build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = random_split(_pop(spark, tables_dir))
    train = split.where(~F.col("is_test"))
    return build_features(split, fit_category_vocab(train), fit_target_encoding(train))


def with_fold_encodings(train: DataFrame, folds: int = 5, target: str = "unit_price",
                        smoothing: float = config.ENCODING_SMOOTHING, salt: str = "fold",
                        columns: tuple[str, ...] = config.ENCODED_COLUMNS) -> DataFrame:
    """Add ``fold`` and, per encoded column, ``te_<column>_without``: one target encoding for each fold f.

    Element f comes from the rows outside fold f and outside the row's own fold, so a model that leaves out fold f
    finds its training and validation features in it. Encoding a row with its own target would let a model read the
    target back (an estate with one listing maps one-to-one to its price). Sums per (value, fold) serve all folds.
    """
    rows = fold_of(train, folds, salt)
    per_fold = [F.when(F.col("fold") == f, F.col(target)) for f in range(folds)]
    sums = F.array(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in per_fold])
    counts = F.array(*[F.count(x) for x in per_fold])

    def without(values: str, f: Column) -> Column:
        own = F.get(values, F.col("fold"))
        total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        return total - own - F.when(f == F.col("fold"), 0.0).otherwise(F.get(values, f))

    out = rows.crossJoin(F.broadcast(rows.agg(sums.alias("__all_s"), counts.alias("__all_n"), F.avg(target).alias("__mean"))))
    ids = F.sequence(F.lit(0), F.lit(folds - 1))
    for c in columns:
        stats = rows.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("__value")).agg(sums.alias("__s"), counts.alias("__n"))

        def encoding(f: Column) -> Column:
            prior = F.coalesce(F.try_divide(without("__all_s", f), without("__all_n", f)), F.col("__mean"))
            n = without("__n", f)
            return F.when(n > 0, (without("__s", f) + smoothing * prior) / (n + smoothing)).otherwise(prior)

        out = out.join(stats, out[c] == stats["__value"], "left").withColumn(f"te_{c}_without", F.transform(ids, encoding)).drop(
            "__value", "__s", "__n")
    return out.drop("__all_s", "__all_n", "__mean")


def fold_features(train: DataFrame, vocab: DataFrame, folds: int = 5, key: str = "hhid", label: str = "unit_price") -> DataFrame:
    """Feature rows of training listings with ``fold`` and an encoding for each fold left out; see ``without_fold``."""
    folded = fold_categories(base_features(with_fold_encodings(train, folds)), vocab)
    plain = [c for c in FEATURE_COLUMNS if c not in config.ENCODED_FEATURES]
    return folded.select(key, "fold", *plain, *[f"{c}_without" for c in config.ENCODED_FEATURES], F.col(label).alias("label"))


def without_fold(rows: DataFrame, fold: int | None = None) -> DataFrame:
    """Rows of ``fold_features`` with the encodings that leave out ``fold``, or only each row's own fold."""
    left_out = F.col("fold") if fold is None else F.lit(fold)
    return rows.withColumns({c: F.get(f"{c}_without", left_out) for c in config.ENCODED_FEATURES}).drop(
        *[f"{c}_without" for c in config.ENCODED_FEATURES])
