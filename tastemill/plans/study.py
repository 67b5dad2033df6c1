"""End-to-end pipeline from raw ratings to model error analysis. Stages exchange data only through files."""

import hashlib
import logging
from collections.abc import Sequence
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED
from tastemill.operators.blocks import count_partitions, union_all
from tastemill.operators.cohorts import DEFAULT_SPLIT_FRACTIONS
from tastemill.operators.evaluation import compute_user_metrics
from tastemill.plans.diagnosis import analyze_errors
from tastemill.plans.experiments import BASELINE_REPORT, tune_baseline
from tastemill.plans.export import export_model
from tastemill.plans.split import split_ratings
from tastemill.plans.training import train_model
from tastemill.session import configured, get_resource_limits
from tastemill.sources import files, splits, tables
from tastemill.sources.models import load_model

_TEXT_CODEC = "gzip"
# A rating takes about 12x as much space in task memory as it does compressed on disk.
_EXPANSION = 12


def run_study(
    spark: SparkSession,
    ratings: str,
    tags: str,
    output: str,
    seed: int = DEFAULT_SEED,
    rank: int = 50,
    reg: float = 0.01,
    iterations: int = 15,
    mode: str = "activity",
    fractions: Sequence[float] = DEFAULT_SPLIT_FRACTIONS,
) -> DataFrame:
    """Run the split, baseline, model, export and diagnosis stages, resuming from the first incomplete one.

    A stage is complete only if its directory has a completion marker for the same arguments. Otherwise its existing
    output is moved aside and it is rerun along with all downstream stages. The split CSV files and the recommendation
    dump, which make up most of the output, are gzipped. Returns ``artifact, n_rows, test_map``.
    """
    split_path = f"{output}/split"
    model_path = f"{output}/model"
    train_path, test_path = (
        f"{split_path}/{splits.SPLIT_PARTITION_DIRS[name]}"
        for name in ("train", "test")
    )
    stages = {
        "split": partial(
            split_ratings,
            ratings=ratings,
            mode=mode,
            fractions=tuple(fractions),
            seed=seed,
            compression=_TEXT_CODEC,
        ),
        "baseline": partial(tune_baseline, split=split_path),
        "model": partial(
            train_model,
            train=train_path,
            rank=rank,
            reg=reg,
            iterations=iterations,
            seed=seed,
        ),
        "export": partial(
            export_model,
            split=split_path,
            model=model_path,
            seed=seed,
            compression=_TEXT_CODEC,
        ),
        "diagnosis": partial(
            analyze_errors,
            dump=f"{output}/export/prediction_lines",
            truth=test_path,
            tags=tags,
        ),
    }

    def is_stage_complete(name: str) -> bool:
        return files.is_complete(
            spark, f"{output}/{name}", _hash_stage_params(stages[name])
        )

    storage_conf = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.files.maxPartitionBytes": count_partitions(
            get_resource_limits(spark).block_bytes, _EXPANSION
        ),
    }
    pending_stages = list(dropwhile(is_stage_complete, stages))
    for name, stage_path in zip(
        pending_stages,
        files.prepare_output_paths(spark, output, *pending_stages, overwrite=True),
    ):
        logging.getLogger(__name__).info("Running the stage %s", name)
        with configured(spark, storage_conf):
            stages[name](spark, output=stage_path)
        files.mark_complete(spark, stage_path, _hash_stage_params(stages[name]))
    return _summarize_outputs(spark, output)


def _hash_stage_params(stage: partial) -> str:
    return "-" + hashlib.sha256(repr(stage.keywords).encode()).hexdigest()[:16]


def _summarize_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Return row counts for the stage outputs, plus test MAP for the baseline and the exported recommendations."""
    model = load_model(spark, f"{output}/model")
    baseline_df = tables.read_csv(spark, f"{output}/baseline/report", BASELINE_REPORT)
    user_metrics_df = compute_user_metrics(
        spark.read.parquet(f"{output}/export/predictions")
    )
    artifacts = {
        name: splits.read_split_rows(spark, f"{output}/split", name)
        for name in splits.SPLIT_PARTITION_DIRS
    } | {
        "popularity": tables.read_popularity(spark, f"{output}/export/popularity"),
        "movie_factors": model.movies,
        "user_factors": model.users,
    }
    is_test = F.col("split") == "test"
    summary_dfs = [
        *(
            df.agg(F.lit(name), F.count("*"), F.lit(None).cast("double"))
            for name, df in artifacts.items()
        ),
        baseline_df.agg(
            F.lit("baseline_trials"),
            F.count_if(~is_test),
            F.max(F.when(is_test, F.col("mean_ap"))),
        ),
        user_metrics_df.agg(F.lit("predictions"), F.count("*"), F.avg("ap")),
    ]
    return union_all(*(df.toDF("artifact", "n_rows", "test_map") for df in summary_dfs))
