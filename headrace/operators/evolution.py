"""Schema evolution: merging the schemas of an incoming batch and a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from headrace.errors import SchemaConflict
from headrace.functions.columns import quoted

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_DIGITS = 38


def _widen_numeric_type(left: NumericType, right: NumericType) -> DataType | None:
    if left in _INTEGER_DIGITS and right in _INTEGER_DIGITS:
        return max(left, right, key=_INTEGER_DIGITS.get)
    if not any(isinstance(dtype, DecimalType) for dtype in (left, right)):
        return DoubleType()
    promoted_types = [
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in (left, right)
    ]
    if not all(isinstance(dtype, DecimalType) for dtype in promoted_types):
        return None
    scale = max(dtype.scale for dtype in promoted_types)
    precision = scale + max(dtype.precision - dtype.scale for dtype in promoted_types)
    return DecimalType(precision, scale) if precision <= _MAX_DECIMAL_DIGITS else None


def _common_type(
    stored: DataType, incoming: DataType, mixed_as_text: bool
) -> DataType | None:
    if _is_same_type(stored, incoming) or isinstance(incoming, NullType):
        return stored
    both_numeric = isinstance(stored, NumericType) and isinstance(incoming, NumericType)
    if both_numeric and (widened_type := _widen_numeric_type(stored, incoming)):
        return widened_type
    if mixed_as_text and all(
        isinstance(dtype, NumericType | BooleanType | StringType)
        for dtype in (stored, incoming)
    ):
        return StringType()
    return None


def _is_same_type(left: DataType, right: DataType) -> bool:
    return left.simpleString() == right.simpleString()


def evolve_schema(
    stored: StructType, incoming: StructType, mixed_as_text: bool = False
) -> StructType:
    """Merge the stored and incoming schemas into one that is compatible with both.

    Columns are matched case-insensitively, new columns are appended and numeric types are widened. With
    `mixed_as_text`, conflicting numeric, boolean or string types become string. Any other type change raises
    `SchemaConflict`.
    """
    fields = {
        field.name.lower(): StructField(field.name, field.dataType) for field in stored
    }
    for field in incoming.toNullable():
        existing_field = fields.get(field.name.lower())
        if existing_field is None:
            if not isinstance(field.dataType, NullType):
                fields[field.name.lower()] = StructField(field.name, field.dataType)
            continue
        common_type = _common_type(
            existing_field.dataType, field.dataType, mixed_as_text
        )
        if common_type is None:
            raise SchemaConflict(
                f"column {existing_field.name!r} is stored as {existing_field.dataType.simpleString()} "
                f"but the batch has {field.dataType.simpleString()}"
            )
        fields[field.name.lower()] = StructField(existing_field.name, common_type)
    return StructType(list(fields.values()))


def column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def get_added_fields(stored: StructType, evolved: StructType) -> StructType:
    return StructType([field for field in evolved if field.name not in stored.names])


def get_retyped_fields(stored: StructType, evolved: StructType) -> StructType:
    old_types = column_types(stored)
    new_types = column_types(evolved)
    return StructType(
        [
            evolved[name]
            for name in old_types
            if name in new_types and old_types[name] != new_types[name]
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project `df` onto `schema`, casting mismatched types and filling missing columns with nulls."""
    if _is_same_type(df.schema, schema):
        return df
    existing_cols = {name.lower() for name in df.columns}
    missing_col_exprs = [
        f"NULL AS {quoted(name)}"
        for name in schema.names
        if name.lower() not in existing_cols
    ]
    return df.selectExpr("*", *missing_col_exprs).to(schema.toNullable())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are optimized away."""
    return conform_to_schema(spark.sql("SELECT NULL AS _nothing WHERE false"), schema)
