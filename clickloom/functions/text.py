"""Cutting, cleaning and keying text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column


def field(text: ColumnOrName, separator: str, number: int) -> Column:
    """The ``number``-th field of ``text``, from 1; empty if there are fewer fields.

    Equal to ``split_part``, but it scans bytes instead of building an array for every row.
    """
    has_fewer = F.substring_index(text, separator, number - 1) == as_column(text)
    last_of_first = F.substring_index(
        F.substring_index(text, separator, number), separator, -1
    )
    return F.when(has_fewer, "").otherwise(last_of_first)


def normalize_search_term(typed: ColumnOrName) -> Column:
    """A typed term in lower case, trimmed, with runs of white or no-break space made one space."""
    return F.trim(F.regexp_replace(F.lower(typed), r"[\s ]+", " "))


def portable_key(identifier: ColumnOrName) -> Column:
    """A 60-bit key that any system with MD5 can reproduce: the first 15 hexadecimal digits."""
    return F.conv(F.substring(F.md5(identifier), 1, 15), 16, 10).cast("bigint")
