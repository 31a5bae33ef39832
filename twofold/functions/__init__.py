"""Column expressions shared by the operators; all are Spark built-ins."""

from twofold.functions.text import (
    TOKEN_PATTERN,
    context_parts,
    has_line_break,
    has_tab,
    is_plain_uint64,
    java_double_text,
    tab_fields,
    word_count,
)

__all__ = [
    "TOKEN_PATTERN",
    "context_parts",
    "has_line_break",
    "has_tab",
    "is_plain_uint64",
    "java_double_text",
    "tab_fields",
    "word_count",
]
