"""Column expressions shared by the sources and operators."""

from matrixframe.functions.parsing import (
    decimal_value,
    integer_value,
    is_integer_token,
    strip_one_cr,
)

__all__ = [
    "decimal_value",
    "integer_value",
    "is_integer_token",
    "strip_one_cr",
]
