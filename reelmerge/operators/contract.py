"""Schema checks for tables that other teams depend on."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def enforce_contract(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and select its columns in order, without casting or filling values.

    Raises:
        ContractError: If any columns are missing or mistyped. Lists all of them, before any row is read.
    """
    actual_types = dict(df.dtypes)
    violations = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if violations:
        raise ContractError("; ".join(violations))
    return df.select(*schema.names)
