"""Column expressions shared by the operators."""
from stokehold.functions.text import (
    WHITESPACE,
    has_header_collision,
    lower_ascii,
    strip_cells,
    strip_text,
    title_key,
    unique_headers,
)

__all__ = [
    "WHITESPACE",
    "has_header_collision",
    "lower_ascii",
    "strip_cells",
    "strip_text",
    "title_key",
    "unique_headers",
]
