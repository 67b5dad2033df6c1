"""Create the train/validation/test split shared by all experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.draws import DEFAULT_SEED
from tastemill.functions.ratings import is_valid
from tastemill.operators.cohorts import DEFAULT_SPLIT_FRACTIONS, SplitConfig
from tastemill.operators.holdout import label_ratings, filter_valid_ratings
from tastemill.sources import splits
from tastemill.sources.files import prepare_output_paths
from tastemill.sources.tables import write_quarantine, read_ratings


def split_ratings(
    spark: SparkSession,
    ratings: str,
    output: str,
    mode: str = "activity",
    fractions: Sequence[float] = DEFAULT_SPLIT_FRACTIONS,
    seed: int = DEFAULT_SEED,
    held_out: int = 3,
    overwrite: bool = False,
    compression: str = "none",
) -> DataFrame:
    """Hold out the latest ratings of validation and test users, and write the three splits as CSV.

    Invalid rows are quarantined in ``<output>/invalid``, with the raw ``line`` if the input is CSV.
    ``compression`` is the codec for the splits, such as ``gzip``. Returns all split rows with their ``split`` label.
    """
    # Require two ratings beyond the holdout so that every evaluated user still has training data.
    config = SplitConfig(mode, fractions, seed, held_out, frequent_from=held_out + 2)
    raw_df = read_ratings(spark, ratings, with_line=True)
    quarantine_path, *_ = prepare_output_paths(
        spark,
        output,
        "invalid",
        *splits.SPLIT_PARTITION_DIRS.values(),
        overwrite=overwrite
    )
    splits.write_split(
        label_ratings(filter_valid_ratings(raw_df.drop("line")), config),
        output,
        compression,
    )
    write_quarantine(raw_df.filter(~is_valid()), quarantine_path)
    return splits.read_split_rows(spark, output)
