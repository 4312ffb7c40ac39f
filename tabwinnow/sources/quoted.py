"""Read delimited files with optionally quoted fields using Spark's CSV reader."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwinnow.functions import sql
from tabwinnow.sources.delimited import check_field_count, profile_records
from tabwinnow.sources.names import validate_names


@dataclass(frozen=True)
class CsvSource:
    """A CSV file source. Inside a quoted field, the ``quote`` character is escaped by doubling it.

    With ``multiline``, quoted fields may also contain line breaks, but each file is then read by a single task.
    """

    path: str
    separator: str = ","
    quote: str = '"'
    multiline: bool = False

    def read(
        self,
        spark: SparkSession,
        names: Sequence[str] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the files with the given column ``names`` or ``schema``. With neither, each file must have a header.

        The column names alone determine the column count: empty and missing fields are null, and extra fields are
        dropped. Without a ``schema``, a first pass infers the types from all records, as in
        :mod:`tabwinnow.sources.delimited`, and fails if the number of names is not the most common field count.
        """
        has_header = names is None and schema is None
        dialect = {
            "sep": self.separator,
            "quote": self.quote,
            "escape": self.quote,
            "multiLine": self.multiline,
        }
        reader = spark.read.options(header=has_header, **dialect)
        if schema is not None:
            return reader.csv(self.path, schema)
        names = reader.csv(self.path).columns if has_header else list(names)
        validate_names(names)
        columns = list(map(sql.quote, names))
        corrupt_col = sql.unique_name("misfit", names)
        string_schema = ", ".join(
            f"{column} string" for column in [*columns, corrupt_col]
        )
        raw_df = reader.csv(
            self.path, string_schema, columnNameOfCorruptRecord=corrupt_col
        )
        types = self._infer_types(raw_df, columns, corrupt_col)
        return raw_df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in zip(columns, types)
            )
        )

    def _infer_types(
        self, raw_df: DataFrame, columns: list[str], corrupt_col: str
    ) -> list[str]:
        """Infer the column types. ``corrupt_col`` holds the raw line of records with too few or too many fields."""
        num_columns = len(columns)
        fields_expr = sql.array(
            f"coalesce({column}, '')" for column in [*columns, corrupt_col]
        )
        profile = sorted(
            profile_records(
                raw_df.selectExpr(f"{fields_expr} AS fields"), "fields"
            ).collect()
        )
        if not profile:
            return ["string"] * num_columns
        valid_count = profile[num_columns].present - profile[num_columns].filled
        if valid_count < profile[num_columns].filled:
            quoted_pattern = sql.text("{0}.*?{0}".format(re.escape(self.quote)))
            unquoted_df = raw_df.selectExpr(
                f"regexp_replace({corrupt_col}, {quoted_pattern}, '') AS line",
                f"{fields_expr} AS fields",
            )
            # The reader only detects corrupt records if it parses every field, so filter on all to prevent pruning.
            check_field_count(
                unquoted_df.filter("array_max(fields) != ''"),
                num_columns,
                valid_count,
                self.separator,
            )
        return [column.column_type for column in profile[:num_columns]]
