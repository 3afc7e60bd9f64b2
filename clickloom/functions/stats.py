"""Report aggregates that handle edge cases differently from standard SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions import ColumnOrName


def sum_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def sample_variance(value: ColumnOrName) -> Column:
    """Return the sample variance, forced to exactly 0 for constant values.

    Merging partial aggregates across partitions can otherwise leave floating-point error.
    """
    is_constant = (F.min(value) == F.max(value)) & (F.count(value) > 1)
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))
