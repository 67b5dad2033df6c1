"""Export datasets for serving and analysis from a split and a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.draws import DEFAULT_SEED
from tastemill.operators.blocks import union_all
from tastemill.operators.evaluation import join_personalized_lists, build_ground_truth
from tastemill.operators.holdout import Split, filter_valid_ratings
from tastemill.operators.model import (
    recommend,
    recommend_unseen,
    recommend_as_lists,
    sample_vectors,
)
from tastemill.operators.popularity import (
    DEFAULT_PRIOR,
    DEFAULT_LIST_LENGTH,
    with_popularity,
)
from tastemill.sources.dumps import serialize_lists, serialize_vectors
from tastemill.sources.files import prepare_output_paths
from tastemill.sources.models import load_model
from tastemill.sources.splits import read_split
from tastemill.sources.tables import (
    get_compression_options,
    read_ratings,
    read_table,
    write_parquet,
    write_popularity,
)

SAMPLES = ("user_sample", "movie_sample")


def export_model(
    spark: SparkSession,
    split: str,
    model: str,
    output: str,
    length: int = 500,
    prior: int = DEFAULT_PRIOR,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
    compression: str = "none",
) -> DataFrame:
    """Export movie popularity, sampled vectors, and each test user's ground truth and recommendations.

    Returns ``predictions`` (``user_id, relevant, recommended``), whose lists are also written as text to
    ``prediction_lines``. ``compression`` sets the codec for that text output, such as ``gzip``.
    """
    data_split = read_split(spark, split)
    factor_model = load_model(spark, model)
    output_names = "predictions", "prediction_lines", "popularity", *SAMPLES
    predictions_path, text_path, *_ = prepare_output_paths(
        spark, output, *output_names, overwrite=overwrite
    )
    write_popularity_export(data_split, output, prior)
    export_samples(spark, model, output, seed=seed)
    lists_df = recommend_as_lists(factor_model, length, data_split.test)
    predictions_df = write_parquet(
        join_personalized_lists(build_ground_truth(data_split.test), lists_df),
        predictions_path,
    )
    serialize_lists(predictions_df).write.options(
        **get_compression_options(compression)
    ).text(text_path)
    return predictions_df


def export_popularity(
    spark: SparkSession,
    split: str,
    output: str,
    prior: int = DEFAULT_PRIOR,
    overwrite: bool = False,
) -> DataFrame:
    """Write and return ``popularity``: a CSV directory with each training movie's totals and damped mean rating."""
    return write_popularity_export(read_split(spark, split), output, prior, overwrite)


def write_popularity_export(
    split: Split, output: str, prior: int = DEFAULT_PRIOR, overwrite: bool = False
) -> DataFrame:
    """Write the same output as ``export_popularity`` from a ``Split`` object, which need not be saved."""
    [popularity_path] = prepare_output_paths(
        split.ledger.sparkSession, output, "popularity", overwrite=overwrite
    )
    return write_popularity(
        with_popularity(split.train_totals("movie_id"), prior), popularity_path
    )


def export_samples(
    spark: SparkSession,
    model: str,
    output: str,
    user_fraction: float = 0.01,
    movie_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    overwrite: bool = False,
) -> DataFrame:
    """Write random samples of the user and movie vectors as text. Returns the written rows as ``side, line``."""
    factors_by_side = load_model(spark, model).sides()
    output_paths = prepare_output_paths(spark, output, *SAMPLES, overwrite=overwrite)
    sample_dfs = []
    for side, fraction, path in zip(
        factors_by_side, (user_fraction, movie_fraction), output_paths
    ):
        serialize_vectors(
            sample_vectors(factors_by_side[side], fraction, seed, side)
        ).write.text(path)
        sample_dfs.append(
            spark.read.text(path).select(
                F.lit(side).alias("side"), F.col("value").alias("line")
            )
        )
    return union_all(*sample_dfs)


def export_lists(
    spark: SparkSession,
    model: str,
    output: str,
    users: str = "",
    length: int = DEFAULT_LIST_LENGTH,
    overwrite: bool = False,
) -> DataFrame:
    """Write and return ``lists``: top movies, including seen ones, for all model users or those in the ``users`` table."""
    factor_model = load_model(spark, model)
    users_df = read_table(spark, users, "user_id long") if users else None
    [lists_path] = prepare_output_paths(spark, output, "lists", overwrite=overwrite)
    return write_parquet(recommend(factor_model, length, users_df), lists_path)


def export_serving_lists(
    spark: SparkSession,
    ratings: str,
    model: str,
    output: str,
    length: int = DEFAULT_LIST_LENGTH,
    overwrite: bool = False,
) -> DataFrame:
    """Write and return ``lists``: unrated movies for every user, ranked by the model with a popularity fallback."""
    ratings_df = filter_valid_ratings(read_ratings(spark, ratings))
    factor_model = load_model(spark, model)
    [lists_path] = prepare_output_paths(spark, output, "lists", overwrite=overwrite)
    return write_parquet(recommend_unseen(factor_model, ratings_df, length), lists_path)
