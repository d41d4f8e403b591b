"""CSV feed definitions, including the order feed used by the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUDIT_FIELDS = [
    StructField(
        "loaded_at", TimestampType(), metadata={"comment": "When the row was written"}
    ),
    StructField(
        "source_file", StringType(), metadata={"comment": "File that wrote the row"}
    ),
]
AUDIT_COLUMNS = [field.name for field in AUDIT_FIELDS]


@dataclass(frozen=True)
class Feed:
    """The positional schema and merge key of a CSV feed.

    Non-nullable fields are required: a line that leaves one empty is invalid.
    """

    schema: StructType
    key: list[str]

    def __post_init__(self) -> None:
        required_columns = {field.name for field in self.schema if not field.nullable}
        if not self.key or not required_columns.issuperset(self.key):
            raise ValueError(f"the key {self.key} must consist of required columns")

    @classmethod
    def of_table(cls, table_schema: StructType, key: list[str]) -> Feed:
        """Build a feed from a table schema, excluding the audit columns."""
        return cls(
            StructType(
                [field for field in table_schema if field.name not in AUDIT_COLUMNS]
            ),
            key,
        )

    def under_working_names(self) -> Feed:
        """Return a copy with columns aliased to avoid collisions with the loader's, e.g. ``line_no``."""
        fields = [
            StructField(
                f"field_{index}", field.dataType, field.nullable, {"label": field.name}
            )
            for index, field in enumerate(self.schema)
        ]
        return Feed(
            StructType(fields),
            [fields[self.columns.index(name)].name for name in self.key],
        )

    def label(self, column: str) -> str:
        """Return the column's display name for reports."""
        return self.schema[column].metadata.get("label", column)

    @property
    def columns(self) -> list[str]:
        """The names of the file's columns."""
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The names of the file's non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def table_schema(self) -> StructType:
        """The target table schema: the file's columns followed by the two audit columns."""
        return StructType([*self.schema, *AUDIT_FIELDS])

    @property
    def table_columns(self) -> list[str]:
        """The names of the table's columns."""
        return self.table_schema.fieldNames()


def _field_with_comment(
    name: str, data_type: DataType, comment: str, nullable: bool = True
) -> StructField:
    return StructField(name, data_type, nullable, {"comment": comment})


ORDERS = Feed(
    StructType(
        [
            _field_with_comment(
                "order_id", StringType(), "Key that rows are matched on", nullable=False
            ),
            _field_with_comment("product_name", StringType(), "What was ordered"),
            _field_with_comment("quantity", LongType(), "How many were ordered"),
            _field_with_comment("unit_price", DoubleType(), "What one of them costs"),
            _field_with_comment(
                "order_date", DateType(), "Day of the order, as its sender gives it"
            ),
            _field_with_comment(
                "customer_email", StringType(), "Where the buyer can be reached"
            ),
            _field_with_comment(
                "region", StringType(), "Area that the sale counts for"
            ),
        ]
    ),
    key=["order_id"],
)
