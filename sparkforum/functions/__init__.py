"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""
from sparkforum.functions.text import (
    ascii_lower,
    ascii_words,
    code_points,
    full_match,
    is_blank,
    text_lines,
    whitespace_tokens,
)

__all__ = [
    "ascii_lower",
    "ascii_words",
    "code_points",
    "full_match",
    "is_blank",
    "text_lines",
    "whitespace_tokens",
]
