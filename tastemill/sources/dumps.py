"""Serialize and parse vectors and recommendation lists as ``Row(...)`` lines, the format notebooks exchange."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.text import concat_ids
from tastemill.operators.merging import deduplicate_by_last_line
from tastemill.sources.lines import accepted, with_columns_evaluated_once

_UNSIGNED_INT_PATTERN = "[0-9]++"
_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"


def serialize_vectors(vectors: DataFrame) -> DataFrame:
    """Serialize each vector as a ``line`` like ``Row(id=7, features=[0.5, -1.25e-5])``, without losing precision."""
    feature_strings = F.col("features").cast("array<double>").cast("array<string>")
    features_text = F.translate(F.array_join(feature_strings, ", "), "E", "e")
    return vectors.select(
        F.format_string("Row(id=%d, features=[%s])", "id", features_text).alias("line")
    )


def parse_vectors(lines: DataFrame, dimensions: int = 0) -> DataFrame:
    """Add ``id``, ``features`` and a ``status``. Only lines with ``dimensions`` finite values are accepted.

    If ``dimensions`` is omitted, it is inferred from the most common vector length, which takes an extra pass.
    """
    rows = _parse_rows(lines, ("id", "features"), _DECIMAL_PATTERN, "double")
    if not dimensions:
        dimensions = rows.agg(
            F.mode(F.nullifzero(F.array_size("items")), deterministic=True)
        ).first()[0]
    max_abs = F.greatest(F.array_max("items"), -F.array_min("items"))
    return _with_status(
        rows,
        F.array_size("items") == dimensions,
        max_abs < float("inf"),
        ("id", "features"),
    )


def latest_vectors(parsed: DataFrame) -> DataFrame:
    """Return ``id, features`` from the last accepted line for each ID."""
    return deduplicate_by_last_line(accepted(parsed), "id", "features")


def serialize_lists(recommendations: DataFrame) -> DataFrame:
    """Serialize each ``user_id, recommended`` row as a ``line`` like ``Row(userId=7, movieId=[30, 10])``."""
    movie_ids = concat_ids(F.col("recommended"), ", ")
    return recommendations.select(
        F.format_string("Row(userId=%d, movieId=[%s])", "user_id", movie_ids).alias(
            "line"
        )
    )


def parse_lists(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``recommended`` and a ``status``. Lists may have any length, including zero."""
    rows = _parse_rows(lines, ("userId", "movieId"), _UNSIGNED_INT_PATTERN, "long")
    # IDs that overflow 64 bits are cast to null. -1 never occurs, so array_contains returns null if any ID overflowed.
    ids_in_range = F.array_contains("items", -1).isNotNull()
    return _with_status(
        rows, F.col("items").isNotNull(), ids_in_range, ("user_id", "recommended")
    )


def latest_lists(parsed: DataFrame) -> DataFrame:
    """Return ``user_id, recommended`` from the last accepted line for each user, even if its list is empty."""
    return deduplicate_by_last_line(accepted(parsed), "user_id", "recommended")


def _parse_rows(
    lines: DataFrame, field_names: tuple[str, str], item_pattern: str, item_type: str
) -> DataFrame:
    """Add ``key`` and ``items``, which are both null unless the whole line matches the ``Row(...)`` format."""
    line = F.col("line")
    matches = line.rlike(
        rf"\ARow\({field_names[0]}={_UNSIGNED_INT_PATTERN}, {field_names[1]}=\[(?:{item_pattern}(?:, {item_pattern})*+)?\]\)\z"
    )
    key = F.substring_index(F.substring_index(line, ",", 1), "=", -1).try_cast("long")
    tokens = F.split(F.substring_index(F.substring_index(line, "]", 1), "[", -1), ", ")
    items = F.array_remove(tokens, "").try_cast(f"array<{item_type}>")
    rows = with_columns_evaluated_once(
        lines, row=F.when(matches, F.struct(key.alias("key"), items.alias("items")))
    )
    return rows.select(*lines.columns, "row.*")


def _with_status(
    rows: DataFrame,
    is_well_formed: Column,
    items_valid: Column,
    aliases: tuple[str, str],
) -> DataFrame:
    status = F.when(
        is_well_formed & items_valid & F.col("key").isNotNull(), "accepted"
    ).when(is_well_formed, "bad_value")
    rows = rows.withColumn("status", status.otherwise("bad_shape"))
    return rows.withColumnsRenamed({"key": aliases[0], "items": aliases[1]})
