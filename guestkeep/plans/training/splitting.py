"""Split the master table into train, validation and test sets."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guestkeep.functions.ratios import percent
from guestkeep.operators.splits import (
    DEFAULT_RATIOS,
    SPLITS,
    SplitRatios,
    class_quotas,
    class_sizes,
    split_by_class,
    split_in_order,
)
from guestkeep.plans.features.labels import (
    churn_count_aggregates,
    read_guests,
    with_churn_pct,
)
from guestkeep.plans.features.master import (
    MASTER,
    read_master,
    build_master_without_tier,
)
from guestkeep.session import run_concurrently, create_small_df
from guestkeep.settings import REPORT_TIME, SEED
from guestkeep.sources import files
from guestkeep.sources.csv_files import read_csv
from guestkeep.sources.outputs import Outputs
from guestkeep.sources.tables import BOOKINGS


def split_by_time(master: DataFrame, ratios: SplitRatios) -> DataFrame:
    """Add ``row_rank`` and ``split``, with the least recently active customers in train and the most recent in test."""
    return split_in_order(master, [F.desc("recency_days"), "customer_id"], ratios)


def save_splits(outputs: Outputs, df: DataFrame) -> None:
    """Save each split as CSV with the master schema, along with a report of split sizes and churn rates."""
    sizes = with_churn_pct(df.groupBy("split").agg(*churn_count_aggregates()))
    datasets = {
        f"splits/{split}": MASTER.conform(df.where(F.col("split") == split))
        for split in SPLITS
    }
    save_tasks = [
        partial(outputs.save_csv, name, dataset) for name, dataset in datasets.items()
    ]
    run_concurrently(
        outputs.spark, *save_tasks, partial(outputs.save_reports, split_sizes=sizes)
    )


def read_splits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the three saved splits into one DataFrame with a ``split`` column."""
    dfs = [
        read_csv(spark, f"{input_dir}/splits/{name}", MASTER.ddl).withColumn(
            "split", F.lit(name)
        )
        for name in SPLITS
    ]
    return reduce(DataFrame.union, dfs)


def split_saved_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split the saved master table with exact stratification, writing to ``input_dir`` by default."""
    path = f"{input_dir}/{MASTER.name}"
    files.require_path(
        spark, path, "saved master table (the master_dataset job writes it)"
    )
    df = split_by_class(
        read_csv(spark, path, MASTER.ddl), "is_churned", "customer_id", ratios, seed
    )
    save_splits(Outputs(spark, output_dir or input_dir), df)
    return df.select("customer_id", "is_churned", "split")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Save the master table, randomly split it 60/20/20 with exact stratification, and save the splits.

    Each split preserves the overall churn rate, up to rounding. Split assignment is deterministic for the same
    guests and seed.
    """
    outputs = Outputs(spark, output_dir)
    outputs.save_csv(MASTER.name, read_master(spark, data_dir, as_of))
    return split_saved_master(spark, outputs.folder, ratios=ratios, seed=seed)


def time_aware_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> DataFrame:
    """Split the master table 60/20/20 from least to most recently active customer, and save the splits.

    The split is deterministic, with ties broken by id. Churn rates differ widely across splits; see ``split_profile``.
    """
    df = split_by_time(read_master(spark, data_dir, as_of), ratios)
    save_splits(Outputs(spark, output_dir), df)
    return df.select("customer_id", "is_churned", "recency_days", "row_rank", "split")


def _read_time_split(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    ratios: SplitRatios,
    column: str,
) -> DataFrame:
    master = build_master_without_tier(
        read_guests(spark, data_dir), BOOKINGS.read(spark, data_dir), as_of
    )
    return split_by_time(master.select("customer_id", "recency_days", column), ratios)


def split_profile(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> DataFrame:
    """Compare stratified and time-aware splits by size and churn rate, with recency ranges for the latter."""
    time_split = _read_time_split(spark, data_dir, as_of, ratios, "is_churned")
    class_counts = class_sizes(time_split, "is_churned")

    def build_stats(split: str) -> Column:
        in_split = F.col("split") == split
        recency = F.when(in_split, F.col("recency_days"))
        aggs = [
            F.count_if(in_split),
            F.count_if(in_split & (F.col("is_churned") == 1)),
            F.min(recency),
            F.max(recency),
        ]
        return F.struct(F.lit("time_aware"), F.lit(split), *aggs)

    # The class quotas determine the stratified counts, so there is no need to run that split.
    quotas = class_quotas(class_counts, ratios)
    stratified = create_small_df(
        spark,
        [
            ("stratified", split, sum(quota), quota[1], None, None)
            for split, quota in quotas.items()
        ],
        "strategy string, split string, customer_count bigint, churned_count bigint, min_recency double, "
        "max_recency double",
    )
    stats = stratified.union(
        time_split.agg(F.array(*map(build_stats, SPLITS)).alias("lines")).select(
            F.inline("lines")
        )
    )
    return stats.withColumn("size", F.lit(sum(class_counts))).select(
        *stratified.columns[:4],
        percent("customer_count", "size").alias("share_pct"),
        percent("churned_count", "customer_count").alias("churn_pct"),
        "min_recency",
        "max_recency",
    )


def split_segment_mix(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    ratios: SplitRatios = DEFAULT_RATIOS,
) -> DataFrame:
    """Report each segment's share of each time-aware split to reveal distribution shift."""
    return (
        _read_time_split(spark, data_dir, as_of, ratios, "job_category")
        .groupBy("split", "job_category")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("size", F.sum("customer_count").over(Window.partitionBy("split")))
        .withColumn("segment_pct", percent("customer_count", "size"))
        .drop("size")
    )
