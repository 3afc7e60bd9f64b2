"""Parsing of the tracker's delimited product lists (``;100017,;101203``, in slot order)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName, as_column
from clickloom.functions.text import field
from clickloom.settings import FIRST_PAGE, Grid


def list_entries(product_list: ColumnOrName, max_slots: int | None = None) -> Column:
    """Split a product list into entries, including empty ones, up to ``max_slots`` if given."""
    if max_slots is None:
        return F.split(product_list, ",")
    return F.slice(F.split(product_list, ",", max_slots + 1), 1, max_slots)


def entry_product(entry: ColumnOrName) -> Column:
    """Extract the product ID from a list entry; empty if missing."""
    return field(entry, ";", 2)


def clicked_product(product_list: ColumnOrName = "product_list") -> Column:
    """Extract the product ID from a link click, whose list is a single ``;ID`` entry."""
    return F.substr(product_list, F.lit(2))


def grid_row(slot: ColumnOrName, grid: Grid = FIRST_PAGE) -> Column:
    """Return the 1-based grid row of a slot, or null if the slot is out of range."""
    slot = as_column(slot)
    return F.when(slot.between(1, grid.slots), F.ceil(slot / grid.columns).cast("int"))


def grid_column(slot: ColumnOrName, grid: Grid = FIRST_PAGE) -> Column:
    """Return the 1-based grid column of a slot, or null if the slot is out of range."""
    slot = as_column(slot)
    return F.when(
        slot.between(1, grid.slots), ((slot - 1) % grid.columns + 1).cast("int")
    )
