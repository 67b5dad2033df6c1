"""Confidence intervals for means, from an exact bootstrap that never materializes a resample."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED, hash_bucket
from tastemill.functions.vectors import to_list_array
from tastemill.operators.blocks import map_blocks, count_partitions, partition_by_block
from tastemill.workspace import materialize_with_metrics

# Results for a given seed depend on the number of strata, so it is derived from the data, not the cluster size.
_DISTINCT_ROWS_PER_STRATUM = 128
_MAX_STRATA = 1 << 14
_DRAWS_PER_BATCH = 1 << 20


def bootstrap_means(
    df: DataFrame,
    metrics: Sequence[str],
    resamples: int = 10_000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``metric, n_users, mean_value, lower_bound, upper_bound`` for each column in ``metrics``.

    ``df`` must have one row per user and no null metrics. Rows are deduplicated with their counts and hashed into
    strata. Sampling ``n`` rows with replacement is equivalent to first drawing a sample size for each stratum and
    then sampling within each one, which tasks do independently.
    """
    value_counts, stats = materialize_with_metrics(
        df.groupBy(*metrics).agg(F.count("*").alias("copies")), rows=F.count("*")
    )
    n_strata = min(
        count_partitions(stats["rows"], _DISTINCT_ROWS_PER_STRATUM), _MAX_STRATA
    )
    value_counts = value_counts.withColumn("block", hash_bucket(n_strata, *metrics))
    weighted_sums = [F.sum(F.col("copies") * F.col(name)) for name in metrics]
    sizes = np.zeros(n_strata, np.int64)
    totals = np.zeros(len(metrics))
    for stratum, size, *stratum_totals in sorted(
        value_counts.groupBy("block").agg(F.sum("copies"), *weighted_sums).collect()
    ):
        sizes[stratum] = size
        totals += stratum_totals

    resample_func = partial(_resample_stratum, metrics, sizes, resamples, seed % 2**64)
    resampled = map_blocks(
        partition_by_block(value_counts, n_strata),
        resample_func,
        "resample long, sums array<double>",
    )
    # Sum as decimals so the result does not depend on the order in which strata are aggregated.
    resample_sum = F.sum(F.col("part").cast("decimal(38, 15)")).cast("double")
    partial_sums = resampled.select(
        "resample", F.posexplode("sums").alias("at", "part")
    )
    n_users = F.lit(int(sizes.sum())).cast("long")
    means = partial_sums.groupBy("resample", "at").agg(
        (resample_sum / n_users).alias("mean")
    )
    tail_prob = (1 - confidence) / 2
    return (
        means.groupBy("at")
        .agg(F.percentile("mean", [tail_prob, 1 - tail_prob]).alias("bounds"))
        .select(
            F.lit(list(metrics))[F.col("at")].alias("metric"),
            n_users.alias("n_users"),
            (F.lit(totals.tolist())[F.col("at")] / n_users).alias("mean_value"),
            F.col("bounds")[0].alias("lower_bound"),
            F.col("bounds")[1].alias("upper_bound"),
        )
    )


def _resample_stratum(
    metrics: Sequence[str], sizes: np.ndarray, resamples: int, seed: int, rows: pa.Table
) -> pa.Table:
    stratum = rows["block"][0].as_py()
    rows = rows.sort_by([(name, "ascending") for name in metrics])
    values = np.column_stack([rows[name].to_numpy() for name in metrics]).astype(
        np.float64
    )
    probabilities = rows["copies"].to_numpy() / sizes[stratum]
    rng = np.random.default_rng([seed, stratum, stratum + 1])
    batches = np.array_split(
        _stratum_sample_sizes(sizes, stratum, resamples, seed),
        count_partitions(resamples * len(rows), _DRAWS_PER_BATCH),
    )
    sums = np.vstack(
        [rng.multinomial(n_draws, probabilities) @ values for n_draws in batches]
    )
    return pa.table({"resample": np.arange(resamples), "sums": to_list_array(sums)})


def _stratum_sample_sizes(
    sizes: np.ndarray, stratum: int, resamples: int, seed: int
) -> np.ndarray:
    """Return the number of rows each resample draws from ``stratum``.

    The range of strata is bisected repeatedly with binomial draws. Each bisection has its own seed, so all tasks
    compute the same result for it.
    """
    low = 0
    high = len(sizes)
    n_draws = np.full(resamples, sizes.sum())
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = sizes[low:mid].sum() / sizes[low:high].sum()
        n_left = np.random.default_rng([seed, low, high]).binomial(n_draws, left_prob)
        low, high, n_draws = (
            (low, mid, n_left) if stratum < mid else (mid, high, n_draws - n_left)
        )
    return n_draws
