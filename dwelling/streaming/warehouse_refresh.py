"""Incremental warehouse refresh from a folder of arriving snapshot files.

Arriving files are cleaned once, each micro-batch on its own. A publish then merges what is new
and touches only the listings it affects:

* The votes that repair districts are stored as counts. New rows add to them, and a key whose
  winner changed points to the older rows whose district changes.
* A listing is affected if it has new rows or a row with another district. All its rows are
  repaired again and written, with its latest state, as one more layer.
* Readers take each listing from the newest layer that holds it. ``compact`` writes everything
  as one layer once there are many.

The result equals a full rebuild whatever the order and grouping of the files. Layers that were
written but not published, as after a crash, are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelling import config
from dwelling.operators.voting import count_votes, vote_winners
from dwelling.plans.cleaning import CLEAN_COLUMNS, clean_snapshots, with_file_meta
from dwelling.plans.warehouse import latest_listings, repaired_by_bizcircle, repaired_by_community, valid_in
from dwelling.session import materialize
from dwelling.sources.versions import BatchOutput, new_version_id, publish, published_versions
from dwelling.streaming.common import RAW_SNAPSHOT_SCHEMA, read_folder, run_to_end


def _changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose winner differs, new and lost ones included."""
    both = before.withColumnRenamed("winner", "was").join(after, key, "full")
    return both.where(~F.col("was").eqNullSafe(F.col("winner"))).select(key)


class IncrementalWarehouse:
    """A warehouse under ``root`` fed by snapshot files landing in a folder."""

    def __init__(self, spark: SparkSession, root: str, city: str = config.MODEL_CITY,
                 whitelist: tuple[str, ...] = config.DISTRICT_WHITELIST):
        self.spark = spark
        self.root = root.rstrip("/")
        self.place = city, whitelist

    def ingest(self, landing: str, files_per_batch: int | None = None) -> None:
        """Append every new file of ``landing``; already processed files are skipped."""
        src = read_folder(self.spark, landing, RAW_SNAPSHOT_SCHEMA, files_per_batch)
        raw, clean, done = (BatchOutput(self.spark, f"{self.root}/{n}")
                            for n in ("listings_raw", "clean", "processed_files"))

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            raw.write(with_file_meta(batch), batch_id)
            clean.write(clean_snapshots(batch), batch_id)
            done.write(batch.select("source_file").distinct(), batch_id)

        run_to_end(src, write_batch, f"{self.root}/_checkpoint")

    def _layers(self) -> list[str]:
        """Published layers from the last complete one on, oldest first."""
        layers = published_versions(self.spark, f"{self.root}/layers")
        complete = [k for k, layer in enumerate(layers) if layer.endswith("-complete")]
        return layers[complete[-1]:] if complete else layers

    def _layer(self, table: str, layers: list[str]) -> DataFrame:
        parts = [self.spark.read.parquet(f"{self.root}/layers/{layer}/{table}").withColumn("layer", F.lit(layer)) for layer in layers]
        return reduce(DataFrame.unionByName, parts)

    def _current(self, table: str) -> DataFrame:
        """The rows of every listing in the newest layer that holds it."""
        layers = self._layers()
        if len(layers) == 1:
            return self._layer(table, layers).drop("layer")
        newest = self._layer("listings", layers).groupBy("hhid").agg(F.max("layer").alias("layer"))
        return self._layer(table, layers).join(newest, ["hhid", "layer"], "left_semi").drop("layer")

    def publish(self) -> DataFrame:
        """Merge the batches that arrived since the last publish; without any, nothing is written. Returns the latest listings."""
        layers = self._layers()
        arrived = BatchOutput(self.spark, f"{self.root}/clean").read_new(
            self._layer("batches", layers).select("batch_id") if layers else None)
        if arrived is None:
            return self.listings()
        fresh, batches = arrived
        fresh = fresh.select(*CLEAN_COLUMNS)
        if layers:
            history = self._current("listings_all").withColumn("district", F.col("scraped_district")).select(*CLEAN_COLUMNS)
            by_area, by_estate = (self._layer(f"votes_{key}", layers[-1:]).drop("layer") for key in ("bizcircle", "community"))
        else:
            history = fresh.limit(0)
            by_area, by_estate = (count_votes(history, key, "district") for key in ("bizcircle", "community"))

        def winners(votes: DataFrame, key: str) -> DataFrame:
            return vote_winners(votes, key, "district")

        def added(votes: DataFrame, more: DataFrame, key: str) -> DataFrame:
            summed = votes.unionByName(more).groupBy(key, "district").agg(F.sum("n").alias("n")).where("n > 0")
            return materialize(summed, f"votes-{key}")

        def estate_votes(rows: DataFrame, area_winners: DataFrame, sign: int) -> DataFrame:
            first = repaired_by_bizcircle(rows, area_winners, *self.place).where(valid_in(*self.place, "__first"))
            votes = count_votes(first.select("community", F.col("__first").alias("district")), "community", "district")
            return votes.withColumn("n", F.col("n") * sign)

        new_by_area = added(by_area, count_votes(fresh.where(valid_in(*self.place)), "bizcircle", "district"), "bizcircle")
        area_before, area_after = winners(by_area, "bizcircle"), winners(new_by_area, "bizcircle")
        open_rows = history.where((F.col("city") == self.place[0]) & ~F.coalesce(F.col("district").isin(list(self.place[1])), F.lit(False)))
        moved = materialize(open_rows.join(_changed_keys(area_before, area_after, "bizcircle"), "bizcircle", "left_semi"), "moved-rows")
        change = (estate_votes(fresh, area_after, 1).unionByName(estate_votes(moved, area_after, 1))
                  .unionByName(estate_votes(moved, area_before, -1)))
        new_by_estate = added(by_estate, change, "community")
        estate_after = winners(new_by_estate, "community")
        doubtful = open_rows.join(_changed_keys(winners(by_estate, "community"), estate_after, "community"), "community", "left_semi")
        affected = materialize(fresh.select("hhid").union(moved.select("hhid")).union(doubtful.select("hhid")).distinct(), "affected-listings")

        rows = history.join(affected, "hhid", "left_semi").unionByName(fresh).withColumn("scraped_district", F.col("district"))
        repaired = repaired_by_community(repaired_by_bizcircle(rows, area_after, *self.place), estate_after, *self.place)
        return self._write(new_version_id(), repaired.drop("repair_stage"), batches, new_by_area, new_by_estate)

    def _write(self, layer: str, rows: DataFrame, batches: DataFrame, by_area: DataFrame, by_estate: DataFrame) -> DataFrame:
        path = f"{self.root}/layers/{layer}"
        rows.write.parquet(f"{path}/listings_all")
        latest_listings(self.spark.read.parquet(f"{path}/listings_all")).write.parquet(f"{path}/listings")
        batches.write.parquet(f"{path}/batches")
        by_area.write.parquet(f"{path}/votes_bizcircle")
        by_estate.write.parquet(f"{path}/votes_community")
        publish(self.spark, f"{self.root}/layers", layer)
        return self.listings()

    def compact(self) -> DataFrame:
        """Write all current rows as one complete layer, which readers then start from."""
        layers = self._layers()
        votes = [self._layer(f"votes_{key}", layers[-1:]).drop("layer") for key in ("bizcircle", "community")]
        return self._write(f"{new_version_id()}-complete", self._current("listings_all"), self._layer("batches", layers).select("batch_id"), *votes)

    def listings(self) -> DataFrame:
        return self._current("listings")

    def listings_all(self) -> DataFrame:
        return self._current("listings_all").drop("scraped_district")

    def processed_files(self) -> DataFrame:
        return BatchOutput(self.spark, f"{self.root}/processed_files").read_all()
