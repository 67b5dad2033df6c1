"""Compact summaries of a model's latent factor space for inspection and plotting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import parse_genres
from tastemill.operators.matching import find_nearest_neighbors
from tastemill.operators.model import explode_factors
from tastemill.operators.ordering import min_max_scale
from tastemill.operators.pca import plane, reduce_dimensions
from tastemill.operators.profiles import rater_statistics
from tastemill.operators.skew import skew_aware_join, measure_table_size
from tastemill.workspace import materialize_with_metrics


def compute_component_correlations(
    vectors: DataFrame, attributes: DataFrame, attribute_cols: Sequence[str], k: int
) -> DataFrame:
    """Compute Pearson correlations between the first ``k`` principal components and attributes joined on ``id``.

    The components are fitted on all vectors; ``n`` counts the vectors for which the attribute is not null.

    Output columns: ``attribute, component, n, correlation``.
    """
    coordinates = explode_factors(
        reduce_dimensions(vectors, k).join(attributes, "id", "left"),
        "component",
        "coordinate",
    )

    def pearson(name: str) -> Column:
        value = F.col(name)
        coordinate = F.when(F.col(name).isNotNull(), F.col("coordinate"))
        both_vary = (F.min(value) < F.max(value)) & (
            F.min(coordinate) < F.max(coordinate)
        )
        coefficient = F.try_divide(
            F.covar_pop(value, coordinate),
            F.stddev_pop(value) * F.stddev_pop(coordinate),
        )
        correlation = F.when(both_vary, coefficient).alias("correlation")
        return F.struct(
            F.lit(name).alias("attribute"), F.count(value).alias("n"), correlation
        )

    correlations = coordinates.groupBy("component").agg(
        F.array(*map(pearson, attribute_cols)).alias("found")
    )
    return correlations.select("component", F.inline("found")).select(
        "attribute", "component", "n", "correlation"
    )


def build_user_density_grid(
    vectors: DataFrame, ratings: DataFrame, n_bins: int = 50
) -> DataFrame:
    """Project users onto the first two principal components and aggregate them in an ``n_bins`` by ``n_bins`` grid."""
    points = min_max_scale(
        plane(vectors).withColumnRenamed("id", "user_id"),
        {"cell_x": "x", "cell_y": "y"},
    )
    bin_cols = (
        F.least(F.floor(F.col(axis) * n_bins), F.lit(n_bins - 1)).alias(axis)
        for axis in ("cell_x", "cell_y")
    )
    return (
        points.join(rater_statistics(ratings), "user_id", "left")
        .groupBy(*bin_cols)
        .agg(
            F.count("*").alias("n_users"),
            F.count("mean_rating").alias("n_rated"),
            F.avg("mean_rating").alias("mean_rating"),
            F.avg("log_activity").alias("mean_log_activity"),
        )
    )


def compute_genre_agreement(vectors: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """For each genre, compare its share among its movies' ``k`` nearest neighbors with its overall share."""
    catalog = movies.select(
        F.col("movie_id").alias("id"), parse_genres(F.col("genres")).alias("genres")
    )
    genres, metrics = materialize_with_metrics(
        vectors.select("id").join(catalog, "id", "left"), n=F.count("*")
    )
    neighbor_genres = measure_table_size(genres.toDF("match", "theirs"), stored=True)
    edges = (
        find_nearest_neighbors(vectors, k)
        .join(genres, "id")
        .select("id", "genres", F.explode("matches").alias("match"))
    )
    shared_genres = skew_aware_join(edges, neighbor_genres, "match").select(
        F.explode(F.array_intersect("genres", "theirs")).alias("genre")
    )
    genre_counts = (
        genres.select(F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count("*").alias("n_movies"))
    )
    # Every movie has the same number of neighbors, so the mean per-movie share reduces to a ratio of counts.
    neighbor_share = F.try_divide(
        F.coalesce("count", F.lit(0)), F.col("n_movies") * min(k, metrics["n"] - 1)
    )
    base_share = F.col("n_movies") / metrics["n"]
    return genre_counts.join(
        shared_genres.groupBy("genre").count(), "genre", "left"
    ).select(
        "genre",
        "n_movies",
        neighbor_share.alias("neighbor_share"),
        base_share.alias("base_share"),
        (neighbor_share / base_share).alias("lift"),
    )
