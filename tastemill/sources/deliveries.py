"""Strict parsing of incoming CSV files, one record per line, so that a malformed line never affects another."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_valid_rating
from tastemill.functions.text import (
    parse_csv_fields,
    parse_decimal,
    whole_number,
    strip_trailing_cr,
)
from tastemill.sources.lines import with_columns_evaluated_once


def _parse_rating(field: Column) -> Column:
    return F.when(is_valid_rating(parse_decimal(field)), field.try_cast("double"))


def _parse_text(field: Column) -> Column:
    return F.when(field != "", field)


@dataclass(frozen=True)
class CsvFormat:
    """A CSV file format: the header line and one parser per column, which returns null for invalid values."""

    header: str
    columns: Mapping[str, Callable[[Column], Column]]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and a ``status`` to a batch or streaming DataFrame of lines.

        A malformed line is ``bad_shape`` if its quoting or field count is wrong, and ``bad_value`` otherwise.
        Only free-text fields may be empty, in which case they are parsed as null.
        """
        record = strip_trailing_cr(F.col("line"))
        fields = F.col("fields")
        values = {
            name: parser(F.get(fields, i))
            for i, (name, parser) in enumerate(self.columns.items())
        }
        parsed = with_columns_evaluated_once(
            with_columns_evaluated_once(lines, fields=parse_csv_fields(record)),
            **values
        )
        is_well_formed = is_valid = F.array_size(fields) == len(self.columns)
        for name, parser in self.columns.items():
            if parser is not _parse_text:
                is_valid &= F.col(name).isNotNull()
        status = (
            F.when(is_valid, "accepted")
            .when(F.trim(record) == "", "blank")
            .when(record == self.header, "header")
            .when(is_well_formed, "bad_value")
            .otherwise("bad_shape")
        )
        return parsed.select(*lines.columns, *self.columns, status.alias("status"))


RATINGS_CSV_FORMAT = CsvFormat(
    "userId,movieId,rating,timestamp",
    {
        "user_id": whole_number,
        "movie_id": whole_number,
        "rating": _parse_rating,
        "ts": whole_number,
    },
)
TAGS_CSV_FORMAT = CsvFormat(
    "userId,movieId,tag,timestamp",
    {
        "user_id": whole_number,
        "movie_id": whole_number,
        "tag": _parse_text,
        "ts": whole_number,
    },
)
MOVIES_CSV_FORMAT = CsvFormat(
    "movieId,title,genres",
    {"movie_id": whole_number, "title": _parse_text, "genres": _parse_text},
)
