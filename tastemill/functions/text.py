"""Column expressions for parsing genres, tag terms and CSV fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English function words that carry no information about a movie.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "for",
    "in",
    "is",
    "it",
    "of",
    "on",
    "the",
    "to",
    "with",
)

_TERM_PATTERN = r"[\p{L}\p{Nd}']+"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def parse_genres(genres: Column) -> Column:
    """Split a ``|``-separated genre field into distinct, trimmed, non-empty names."""
    names = F.transform(
        F.split(F.coalesce(genres, F.lit("")), r"\|"), lambda name: F.trim(name)
    )
    return F.array_distinct(F.array_remove(names, ""))


def tokenize_terms(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Split ``text`` into lowercase tokens of letters, digits and apostrophes, and remove stop words."""
    terms = F.transform(
        F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0), lambda term: F.lower(term)
    )
    return F.filter(
        terms, lambda term: ~term.isin([word.lower() for word in stop_words])
    )


def concat_ids(ids: Column, separator: str = ",") -> Column:
    """Join an array of ids into a delimited string, preserving order."""
    return F.array_join(ids.cast("array<string>"), separator)


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing carriage return left by a Windows (CRLF) line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_csv_fields(record: Column) -> Column:
    """Parse one CSV record into unquoted fields, or return null if its quoting is malformed.

    ``from_csv`` tolerates stray and unclosed quotes, so it would accept corrupt records as valid data.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    is_well_formed = record.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_well_formed, F.transform(fields, unquote)
    )


def whole_number(text: Column) -> Column:
    """Parse ASCII digits as a 64-bit integer. Returns null for anything else, including signs, padding and overflow."""
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double. Returns null for anything else."""
    return F.when(text.rlike(r"\A[0-9]++(?:\.[0-9]++)?\z"), text.try_cast("double"))
