"""Summarize groups of movies by their user-assigned tags.

An *occurrence* is a row with a ``movie_id``, such as a hit or a miss, and contributes all of that movie's tags.
Popular movies have both many occurrences and many tags, so each side is pre-aggregated and the counts are
multiplied, which avoids a many-to-many join of the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import integer_divide
from tastemill.functions.text import STOP_WORDS, tokenize_terms
from tastemill.operators.blocks import union_all
from tastemill.operators.ordering import add_cumulative_sum
from tastemill.operators.skew import skew_aware_join
from tastemill.workspace import materialize_with_metrics


def count_movie_tags(tags: DataFrame) -> DataFrame:
    """Return tag counts as ``movie_id, tag, copies``, ignoring rows with a null movie or tag."""
    return (
        tags.dropna(subset=["movie_id", "tag"])
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("copies"))
    )


def compute_term_frequencies(
    tags: DataFrame, stop_words: Sequence[str] = STOP_WORDS, **occurrences: DataFrame
) -> DataFrame:
    """Return ``outcome, term, n, weight`` for each named occurrence table. Its most frequent term has weight 1."""
    terms_df = _count_tag_units(
        tags, occurrences, "term", tokenize_terms(F.col("tag"), stop_words)
    )
    terms_df, max_counts = materialize_with_metrics(
        terms_df, **{outcome: F.max(outcome) for outcome in occurrences}
    )

    def build_frequency_struct(outcome: str) -> Column:
        weight = F.try_divide(outcome, F.lit(max_counts[outcome] or 0))
        return F.struct(
            F.lit(outcome).alias("outcome"),
            "term",
            F.col(outcome).alias("n"),
            weight.alias("weight"),
        )

    return terms_df.select(
        F.inline(F.array(*map(build_frequency_struct, occurrences)))
    ).filter(F.col("n") > 0)


def compute_tag_lift(
    tags: DataFrame, hits_df: DataFrame, misses_df: DataFrame
) -> DataFrame:
    """Return ``tag, n_hit, n_missed, lift``: each whole tag's lift in hits over misses, with add-one smoothing."""
    normalized_tags = F.array_remove(F.array(F.lower(F.trim("tag"))), "")
    counts_df = _count_tag_units(
        tags, {"n_hit": hits_df, "n_missed": misses_df}, "tag", normalized_tags
    )
    counts_df, totals = materialize_with_metrics(
        counts_df,
        **{
            count_col: F.sum(F.col(count_col) + 1)
            for count_col in ("n_hit", "n_missed")
        }
    )
    hit_share, missed_share = (
        (F.col(count_col) + 1) / F.lit(total or 1)
        for count_col, total in sorted(totals.items())
    )
    return counts_df.withColumn("lift", hit_share / missed_share)


def build_tag_text(tags: DataFrame) -> DataFrame:
    """Return ``movie_id, n_tags, n_distinct_tags, tag_text``, with each movie's tags sorted and joined by spaces.

    Duplicate tags are shuffled as counts and expanded only in the final string. That string is a single value,
    which Spark limits to 2 GB; ``build_tag_text_parts`` has no such limit.
    """
    return (
        count_movie_tags(tags)
        .groupBy("movie_id")
        .agg(
            F.sum("copies").alias("n_tags"),
            F.count("*").alias("n_distinct_tags"),
            _concat_tags(),
        )
    )


def build_tag_text_parts(tags: DataFrame, tags_per_part: int) -> DataFrame:
    """Return ``movie_id, part, n_tags, tag_text``: the ``build_tag_text`` text in numbered parts, built in parallel."""
    cumulative_df = add_cumulative_sum(
        count_movie_tags(tags), ["tag"], F.col("copies"), "end", within=["movie_id"]
    )
    start = F.col("end") - F.col("copies")
    part = F.col("part")
    part_numbers = F.sequence(
        integer_divide(start, tags_per_part) + 1,
        integer_divide(F.col("end") - 1, tags_per_part) + 1,
    )
    count_in_part = F.least("end", part * tags_per_part) - F.greatest(
        start, (part - 1) * tags_per_part
    )
    parts_df = (
        cumulative_df.withColumn("part", F.explode(part_numbers))
        .withColumn("copies", count_in_part)
        .repartition("movie_id", "part")
    )
    return parts_df.groupBy("movie_id", "part").agg(
        F.sum("copies").alias("n_tags"), _concat_tags()
    )


def _concat_tags() -> Column:
    def repeat_tag(tag_count: Column) -> Column:
        repeats = F.repeat(
            F.concat(tag_count["tag"], F.lit(" ")),
            (tag_count["copies"] - 1).cast("int"),
        )
        return F.concat(repeats, tag_count["tag"])

    tag_counts = F.sort_array(F.collect_list(F.struct("tag", "copies")))
    return F.array_join(F.transform(tag_counts, repeat_tag), " ").alias("tag_text")


def _count_tag_units(
    tags: DataFrame, occurrences: dict[str, DataFrame], token_col: str, tokens: Column
) -> DataFrame:
    """Explode the tag-derived ``tokens`` array into ``token_col`` and count each token per occurrence table."""
    labeled_df = union_all(
        *(
            df.select("movie_id", F.lit(name).alias("source"))
            for name, df in occurrences.items()
        )
    )
    count_exprs = (
        F.count_if(F.col("source") == name).alias(name) for name in occurrences
    )
    movie_counts_df = labeled_df.groupBy("movie_id").agg(*count_exprs)
    tokens_df = skew_aware_join(
        count_movie_tags(tags), movie_counts_df, "movie_id", how="inner"
    ).withColumn(token_col, F.explode(tokens))
    return tokens_df.groupBy(token_col).agg(
        *(F.sum(F.col(name) * F.col("copies")).alias(name) for name in occurrences)
    )
