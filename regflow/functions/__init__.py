"""Column-expression helpers shared by the operators; all run inside the JVM."""

from regflow.functions.text import (
    literal_ci_pattern,
    literal_replacement,
    nan_to_null,
    split_list,
    strip_quotes,
    strip_ws,
    to_int_program,
    tokens,
)

__all__ = [
    "literal_ci_pattern",
    "literal_replacement",
    "nan_to_null",
    "split_list",
    "strip_quotes",
    "strip_ws",
    "to_int_program",
    "tokens",
]
