"""String-to-number casts for provider data that return null on invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

_DECIMAL_PATTERN = r"\A[\x00-\x20]*([+-]?)([0-9]*)\.[0-9]*[\x00-\x20]*\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def lenient_cast(text: Column, data_type: DataType) -> Column:
    """Cast a string to a number, ignoring padding. Integral types truncate towards zero.

    When cast to int, ``" 87.9 "`` becomes 87 and ``".5"`` becomes 0, while ``"87%"`` and ``"1e2"`` become null.
    """
    if isinstance(data_type, IntegralType):
        # Keep the sign and the integer part, adding a leading zero in case the integer part is empty.
        text = F.regexp_replace(text, _DECIMAL_PATTERN, "$10$2")
    return text.try_cast(data_type)


def strict_amount(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null for anything else, including padded values."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
