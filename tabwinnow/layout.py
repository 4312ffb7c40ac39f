"""Column roles for a labelled table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from tabwinnow.errors import DataError
from tabwinnow.functions import sql

FEATURE_TYPES = (NumericType, BooleanType, StringType, StructType)


@dataclass(frozen=True)
class Layout:
    """The key, label and feature columns of a table.

    Random values are derived from ``key``, so it should be unique per row. ``carry`` lists passthrough
    columns that are preserved but not used as features, such as a group id or a timestamp.
    """

    features: tuple[str, ...]
    texts: tuple[str, ...] = ()
    key: str = "row_id"
    label: str = "class"
    carry: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "row_id",
        label: str = "class",
        carry: Sequence[str] = (),
    ) -> "Layout":
        """Infer the layout, treating all but the key, label and passthrough columns as features, in schema order."""
        fields = df.schema.fields
        non_feature_cols = {key, label, *carry}
        if missing := sorted(non_feature_cols - {field.name for field in fields}):
            raise DataError(f"the table lacks the columns {missing}")
        features = [field for field in fields if field.name not in non_feature_cols]
        if not features:
            raise DataError("the table has no feature columns")
        if unsupported := [
            f.name for f in features if not isinstance(f.dataType, FEATURE_TYPES)
        ]:
            raise DataError(
                f"the columns {unsupported} are neither numbers nor text; drop or carry them"
            )
        string_cols = [
            field.name for field in features if isinstance(field.dataType, StringType)
        ]
        return cls(
            tuple(field.name for field in features),
            tuple(string_cols),
            key,
            label,
            tuple(carry),
        )

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def numbers(self) -> tuple[str, ...]:
        """The names of the non-string feature columns."""
        return tuple(name for name in self.features if name not in self.texts)

    @property
    def key_sql(self) -> str:
        return sql.quote(self.key)

    @property
    def label_sql(self) -> str:
        return sql.quote(self.label)

    def around(self, *expressions: str) -> list[str]:
        """Build a select list of the key, the passthrough columns, ``expressions`` and the label, in that order."""
        return [self.key_sql, *map(sql.quote, self.carry), *expressions, self.label_sql]

    def narrow(self, names: Iterable[str]) -> "Layout":
        """Return a copy of the layout restricted to the given features, preserving column order."""
        selected = set(names)
        return replace(
            self,
            features=tuple(name for name in self.features if name in selected),
            texts=tuple(name for name in self.texts if name in selected),
        )
