"""Encode string IDs as integers, which iterative jobs sort, cache and shuffle much faster."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.joins import lookup_join
from reelyard.storage.scratch import materialize, store


class IdEncoder:
    """Map each distinct value in the single-column DataFrame `ids` to a unique bigint.

    An ID's code is its hash, so encoding normally needs no join. Billions of IDs produce a few hash
    collisions. Only the colliding IDs need a lookup, and they get negative surrogate keys.
    """

    def __init__(self, ids: DataFrame, hash_bits: int = 63):
        self._hash_bits = hash_bits
        is_first = (
            F.row_number().over(Window.partitionBy(self._hash("id")).orderBy("id")) == 1
        )
        surrogate_key = -1 - F.monotonically_increasing_id()
        codes = store(
            ids.toDF("id")
            .distinct()
            .withColumn("code", F.when(is_first, self._hash("id")))
            .withColumn("code", F.coalesce("code", surrogate_key)),
            clashes=F.count_if(F.col("code") < 0),
        )
        self._codes = codes.rows
        self._clashes = None
        if codes.figures["clashes"]:
            self._clashes = materialize(codes.rows.filter(F.col("code") < 0))

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the IDs in `columns` with their codes."""
        for column in columns:
            code = self._hash(column)
            if self._clashes is not None:
                df = lookup_join(
                    df, self._clashes.toDF(column, "_code"), column, "left"
                )
                code = F.coalesce("_code", code)
            df = df.withColumn(column, code).drop("_code")
        return df

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the codes in `column` with their IDs."""
        joined_df = lookup_join(df, self._codes.toDF("_id", column), column)
        return joined_df.withColumn(column, F.col("_id")).select(*df.columns)

    def _hash(self, column: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - self._hash_bits)
