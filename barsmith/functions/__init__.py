"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from barsmith.functions.columns import (
    any_missing,
    is_missing,
    nan_to_null,
    null_safe_key,
    round6,
    safe_div,
    year_of,
)

__all__ = ["any_missing", "is_missing", "nan_to_null", "null_safe_key", "round6", "safe_div", "year_of"]
