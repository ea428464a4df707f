"""Column expressions shared by the operators; all of them run inside the JVM."""

from tabspark.functions.text import WHITESPACE, is_blank, nan_to_null, parse_number, strip
from tabspark.functions.numeric import round_half_even, sigmoid, softplus

__all__ = [
    "WHITESPACE",
    "is_blank",
    "nan_to_null",
    "parse_number",
    "strip",
    "round_half_even",
    "sigmoid",
    "softplus",
]
