"""Column expressions for text processing. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, lit, regexp_replace, split

from tablelearn.functions.columns import ColumnOrName

CONTROL_WHITE_SPACE = r"\x09-\x0D"
WHITE_SPACE = r"\x20" + CONTROL_WHITE_SPACE


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split a text into words, preserving order. Null returns an empty array."""
    # Splitting on a single character avoids a regex, and whitespace other than spaces is rare.
    normalized = regexp_replace(text_or_empty(text), f"[{CONTROL_WHITE_SPACE}]", " ")
    return array_remove(split(normalized, " "), "")


def split_paragraphs(text: ColumnOrName, separator: str = "\n") -> Column:
    """Split on the `separator` regex and drop blank paragraphs. Null returns an empty array."""
    paragraphs = split(text_or_empty(text), separator)
    return F.filter(paragraphs, lambda paragraph: paragraph.rlike(f"[^{WHITE_SPACE}]"))
