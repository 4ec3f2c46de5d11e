"""Generate consecutive surrogate keys without a global window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfare.functions.values import constant_array
from windfare.session import checkpoint_dataframe

# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


class KeyedRows(NamedTuple):
    """A DataFrame with a new surrogate key column, and the range of keys assigned."""

    rows: DataFrame
    keys: range

    def raised(self, key_col: str, offset: int) -> KeyedRows:
        return KeyedRows(
            self.rows.withColumn(key_col, F.col(key_col) + offset),
            range(self.keys.start + offset, self.keys.stop + offset),
        )


def assign_sequential_keys(
    df: DataFrame, key_col: str, after: int = 0, order_by: Sequence[str] = ()
) -> KeyedRows:
    """Assign keys ``after + 1``, ``after + 2``, ... without gaps, sorted by ``order_by`` if given.

    The input is checkpointed first, so a retried task sees the same rows in the same order and
    assigns the same keys. Only one count per partition is collected.
    """
    checkpointed_df = checkpoint_dataframe(df.orderBy(*order_by) if order_by else df)
    counts_by_partition = dict(
        checkpointed_df.groupBy(F.spark_partition_id()).count().collect()
    )
    partition_sizes = (
        counts_by_partition.get(partition, 0)
        for partition in range(max(counts_by_partition, default=0) + 1)
    )
    start_keys = list(accumulate(partition_sizes, initial=after + 1))
    row_offset = F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    key = constant_array(start_keys, "bigint")[F.spark_partition_id()] + row_offset
    return KeyedRows(
        checkpointed_df.withColumn(key_col, key), range(start_keys[0], start_keys[-1])
    )
