"""The indicator branch: weekly fetch runs of record envelopes -> a full snapshot -> staged
indicators, and the dashboard's latest values and cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caravan import schemas
from caravan.functions.display import indicator_display, normalize_lang
from caravan.operators import quality as Q
from caravan.operators.clean import keep_best
from caravan.operators.lake import read_snapshot, replace_snapshot
from caravan.operators.normalize import envelope_records
from caravan.operators.payloads import classify
from caravan.operators.serving import labels_for, with_position
from caravan.operators.timeseries import latest_per_key
from caravan.plans.common import feeds, log_checks, published_table, report_load, write_table
from caravan.session import work_dir


# ---- builders -------------------------------------------------------------------------------

def run_outcomes(payloads: DataFrame) -> DataFrame:
    """Per run_id: whether every payload of the run has status 200 (a run with a failed fetch
    fails as a whole)."""
    return payloads.groupBy("run_id").agg(
        (F.count_if(F.col("status") != 200) == 0).alias("complete"))


def latest_complete_run(payloads: DataFrame) -> DataFrame:
    """A one-row DataFrame holding the largest complete run_id (none when no run is)."""
    return run_outcomes(payloads).where("complete").agg(F.max("run_id").alias("run_id")).where(
        F.col("run_id").isNotNull())


def records_of_runs(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records of every usable payload: payload_id, run_id, indicator_code, year, value, and the
    payload's columns ``keep``."""
    usable = classify(payloads).where("ok")
    return envelope_records(usable).select("payload_id", "run_id", "indicator_code", "year",
                                           "value", *keep)


def stage_indicators(records: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (indicator_code, year) of catalog codes, the greatest value when a year
    repeats, with the catalog's name. The records' columns ``keep`` stay too; of equal values the
    record with the greatest of them is taken."""
    named = records.join(catalog.select("indicator_code", "indicator_name"), "indicator_code")
    best = keep_best(named, ["indicator_code", "year"],
                     [F.col("value").desc(), *[F.col(c).desc() for c in keep]])
    return best.select("indicator_code", "indicator_name", F.col("year").cast("int"),
                       F.col("value").cast("double"), *keep)


def build_run(payloads: DataFrame, catalog: DataFrame, run_id, keep: Sequence[str] = ()
              ) -> DataFrame:
    """Staged indicators of one run; empty when the run has a failed fetch.

    ``run_id`` is a number or a one-row DataFrame with a ``run_id`` column.
    """
    if isinstance(run_id, DataFrame):
        of_run = payloads.join(run_id.select("run_id"), "run_id", "left_semi")
    else:
        of_run = payloads.where(F.col("run_id") == F.lit(run_id))
    complete = run_outcomes(of_run).where("complete").select("run_id")
    of_run = of_run.join(complete, "run_id", "left_semi")
    return stage_indicators(records_of_runs(of_run, keep), catalog, keep)


def indicator_checks() -> list[Q.Check]:
    """The five checks of the staged indicator table."""
    return [Q.not_null("indicator_code"), Q.not_null("year"), Q.not_null("value"),
            Q.between("year", 1960, 2100), Q.row_count(1)]


def staged_from(spark: SparkSession, root: str, run_id=None, published: str | None = None
                ) -> DataFrame:
    """The staged indicators: those published below the folder ``published``, or built from a run
    of the feed, by default the latest complete one."""
    if published:
        return published_table(spark, published, "stg_indicators")
    payloads, catalog = feeds(spark, root, "indicator_payloads", "indicators")
    run = latest_complete_run(payloads) if run_id is None else run_id
    return build_run(payloads, catalog, run)


def since_from(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    return staged_from(spark, root).where(F.col("year") >= year)


# ---- jobs -----------------------------------------------------------------------------------

def load_snapshot(spark: SparkSession, root: str, snapshot_root: str, run_id=None) -> DataFrame:
    """Replace the raw indicator snapshot in full with one run's records.

    An empty result (a failed run, or nothing usable) fails before anything is written, so
    the previous snapshot stays as it was. Returns the new snapshot's rows.
    """
    rows = staged_from(spark, root, run_id)
    if rows.isEmpty():
        raise RuntimeError(f"indicator load: run {run_id or 'latest'} yields no rows")
    path = report_load("indicator_load", rows, lambda rows: replace_snapshot(rows, snapshot_root),
                       run=str(run_id or "latest complete"), path=snapshot_root,
                       measures={"indicators": ("distinct", "indicator_code"),
                                 "latest_year": ("max", "year")})
    return spark.read.schema(schemas.STG_INDICATORS).parquet(path)


# ---- queries --------------------------------------------------------------------------------

def indicator_build(spark: SparkSession, root: str, run_id=None) -> DataFrame:
    """Staged indicators of the latest complete run (or ``run_id``): the raw snapshot is
    replaced in full, then the staged table is written and its five checks run."""
    work = work_dir(spark, "indicators")
    snapshot = load_snapshot(spark, root, f"{work}/raw_indicators", run_id)
    table = write_table(snapshot, f"{work}/stg_indicators")
    log_checks(Q.run_checks(table, "stg_indicators", indicator_checks()))
    return table


def envelope_records_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records with a value and a numeric year from every usable payload of every run."""
    (payloads,) = feeds(spark, root, "indicator_payloads")
    return records_of_runs(payloads)


def latest_indicator_values(spark: SparkSession, root: str, published: str | None = None
                            ) -> DataFrame:
    """The latest year's row of each staged indicator."""
    return latest_per_key(staged_from(spark, root, published=published), ["indicator_code"], "year")


def indicator_since_extract(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Staged values from ``year`` on, by code then year, with positions."""
    order = [F.col("indicator_code").asc_nulls_last(), F.col("year").asc_nulls_last()]
    return with_position(since_from(spark, root, year), "indicator_code", order)


def kpi_format(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Display text of each indicator's latest value, by the kind its code names."""
    latest = latest_indicator_values(spark, root)
    return latest.select("indicator_code", "year", "value",
                         indicator_display("indicator_code", "value", lang).alias("display"))


def indicator_cards(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Cards for codes with both a display label in ``lang`` and data since 2000."""
    (labels,) = feeds(spark, root, "display_labels")
    latest = latest_per_key(since_from(spark, root), ["indicator_code"], "year")
    lab = labels_for(labels, "indicator", normalize_lang(lang)).withColumnRenamed(
        "key", "indicator_code")
    return latest.join(lab, "indicator_code", "inner").select(
        "indicator_code", "label", "year", "value",
        indicator_display("indicator_code", "value", lang).alias("display"))


def indicator_load_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly run: 'failed', 'empty' or 'ok', and the rows, codes and latest year."""
    payloads, catalog = feeds(spark, root, "indicator_payloads", "indicators")
    outcomes = run_outcomes(payloads)
    complete = outcomes.where("complete").select("run_id")
    good = payloads.join(complete, "run_id", "left_semi")
    records = records_of_runs(good).join(
        catalog.select("indicator_code", "indicator_name"), "indicator_code")
    per_key = keep_best(records, ["run_id", "indicator_code", "year"], [F.col("value").desc()])
    stats = per_key.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("indicator_code").alias("indicators"),
        F.max("year").cast("int").alias("latest_year"))
    joined = outcomes.join(stats, "run_id", "left")
    outcome = (F.when(~F.col("complete"), F.lit("failed"))
               .when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("empty"))
               .otherwise(F.lit("ok")))
    ok = outcome == "ok"
    return joined.select("run_id", outcome.alias("outcome"),
                         F.when(ok, F.col("rows")).cast("long").alias("rows"),
                         F.when(ok, F.col("indicators")).cast("long").alias("indicators"),
                         F.when(ok, F.col("latest_year")).cast("int").alias("latest_year"))


def snapshot_overwrite(spark: SparkSession, root: str, run_a: int = 1,
                       run_b: int | None = None) -> DataFrame:
    """The snapshot after loading run ``run_a`` and then run ``run_b`` (by default the latest
    complete run). A failed or empty run ``run_b`` leaves run ``run_a``'s snapshot in place."""
    snap = f"{work_dir(spark, 'snapshot')}/raw_indicators"
    load_snapshot(spark, root, snap, run_a)
    try:
        load_snapshot(spark, root, snap, run_b)
    except RuntimeError:
        pass
    return read_snapshot(spark, snap, schemas.STG_INDICATORS)
