"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import ColumnOrName


def or_empty(items: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def pooled(*arrays: ColumnOrName) -> Column:
    """Concatenate arrays in order. Unlike `concat`, null arrays are treated as empty."""
    return F.concat(*map(or_empty, arrays))


def longest_run(numbers: ColumnOrName) -> Column:
    """Return the length of the longest run of consecutive values in an array of distinct ints."""

    def update_run(acc: Column, number: Column) -> Column:
        run_length = F.when(number == acc["expected"], acc["length"] + 1).otherwise(1)
        return F.struct(
            (number.cast("bigint") + 1).alias("expected"),
            run_length.alias("length"),
            F.greatest(acc["longest"], run_length).alias("longest"),
        )

    initial_state = F.struct(
        F.lit(None).cast("bigint").alias("expected"),
        F.lit(0).alias("length"),
        F.lit(0).alias("longest"),
    )
    return F.aggregate(F.sort_array(numbers), initial_state, update_run)["longest"]
