"""Save and load models, stored as a directory containing ``user_vectors.parquet`` and ``movie_vectors.parquet``."""

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.model import FactorModel
from tastemill.sources.files import exists

VECTOR_TABLE_NAMES = {side: f"{side}_vectors.parquet" for side in ("user", "movie")}


def write_vectors(vectors: DataFrame, model_dir: str, side: str) -> None:
    """Write the user or movie vectors to a new table with ``<side>_id`` and 32-bit float ``features``."""
    df = vectors.select(
        F.col("id").alias(f"{side}_id"), F.col("features").cast("array<float>")
    )
    df.write.parquet(f"{model_dir}/{VECTOR_TABLE_NAMES[side]}")


def read_vectors(spark: SparkSession, model_dir: str, side: str) -> DataFrame:
    """Read the user or movie vectors as ``id, features``."""
    df = spark.read.schema(f"{side}_id long, features array<float>").parquet(
        f"{model_dir}/{VECTOR_TABLE_NAMES[side]}"
    )
    return df.withColumnRenamed(f"{side}_id", "id")


def save_model(model: FactorModel, model_dir: str) -> FactorModel:
    """Write both vector tables, which must not exist yet, and return the reloaded model."""
    for side, vectors in model.sides().items():
        write_vectors(vectors, model_dir, side)
    return load_model(model.users.sparkSession, model_dir)


def load_model(spark: SparkSession, model_dir: str) -> FactorModel:
    """Load a model written by ``save_model``, or an ``ALSModel`` saved by MLlib."""
    if exists(spark, f"{model_dir}/userFactors"):
        als_model = ALSModel.load(model_dir)
        factor_dfs = als_model.userFactors, als_model.itemFactors
        return FactorModel(
            *(
                factors.select(F.col("id").cast("long"), "features")
                for factors in factor_dfs
            )
        )
    return FactorModel(
        read_vectors(spark, model_dir, "user"), read_vectors(spark, model_dir, "movie")
    )
