"""Track the latest record per key in the state store and emit a changelog with retractions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def build_signed_changelog(
    updates: DataFrame, key_col: str, order_cols: Sequence[str], num_shards: int
) -> DataFrame:
    """Emit changelog rows for each key whose latest record by `order_cols` changes in a batch.

    The new record has `sign` 1, and the previous one is retracted with `sign` -1. The key and ordering
    columns must be non-null.

    Keys are hashed into shards with one state entry each, which avoids a Python call per key. A batch only
    reads the shards that contain its keys. `num_shards` must stay the same across restarts.
    """
    columns = updates.columns

    def update_state(
        _shard: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            [pa.ipc.deserialize_pandas(state.get[0], use_threads=False)]
            if state.exists
            else []
        )
        latest = previous
        for chunk in chunks:
            combined = pd.concat([chunk[columns], *latest], ignore_index=True)
            latest = [
                combined.sort_values(list(order_cols), kind="stable").drop_duplicates(
                    key_col, keep="last"
                )
            ]
        state.update(
            (
                pa.ipc.serialize_pandas(
                    latest[0], nthreads=1, preserve_index=False
                ).to_pybytes(),
            )
        )
        changelog = pd.concat(
            [latest[0].assign(sign=1), *(pdf.assign(sign=-1) for pdf in previous)]
        )
        yield changelog.drop_duplicates([key_col, *order_cols], keep=False)

    sharded = updates.withColumn(
        "_shard", F.pmod(F.xxhash64(key_col), F.lit(num_shards))
    ).groupBy("_shard")
    output_schema = f"{updates.schema.toNullable().toDDL()}, sign bigint"
    return sharded.applyInPandasWithState(
        update_state,
        output_schema,
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
