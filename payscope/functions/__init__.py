"""Column expressions shared by the operators."""

from payscope.functions.paths import dataset_tag, file_name, release_year
from payscope.functions.text import double_text, float_text, normalized_title
from payscope.functions.tokens import is_plain_number, plain_number

__all__ = [
    "dataset_tag",
    "double_text",
    "file_name",
    "float_text",
    "is_plain_number",
    "normalized_title",
    "plain_number",
    "release_year",
]
