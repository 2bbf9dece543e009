"""Micro-batch context and keyed stateful processing for logic that built-in aggregates cannot express."""

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from changewatch.sources.commits import AppendTable, SnapshotTable, UpsertTable
from changewatch.sources.outputs import LOSSLESS_JSON_OPTIONS

# Commit number for the initial load before the stream starts; micro-batch commits are numbered after it.
INITIAL_COMMIT = 0

Record = dict[str, str | int | bool | None]
StateUpdateFunction = Callable[
    [list[Record], list[Record]], tuple[list[Record], list[Record]]
]


class MicroBatch:
    """The ``rows`` of one micro-batch and the ``commit`` number used for its writes."""

    def __init__(self, rows: DataFrame, batch_id: int, cleanup: ExitStack):
        self.rows = rows
        self.spark = rows.sparkSession
        self.commit = INITIAL_COMMIT + 1 + batch_id
        self._cleanup = cleanup

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` in memory or on disk until the batch ends."""
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def stored(self, table: AppendTable | UpsertTable | SnapshotTable) -> DataFrame:
        """Read the table as of the previous batch, even if this batch is being replayed."""
        return table.read(self.spark, before=self.commit)

    def updated(self, table: AppendTable | UpsertTable | SnapshotTable) -> DataFrame:
        """Read the table including this batch's writes."""
        return table.read(self.spark, before=self.commit + 1)

    def written(self, table: AppendTable | UpsertTable) -> DataFrame:
        """Return the rows that this batch has written to the table."""
        return table.written_since(self.spark, self.commit, before=self.commit + 1)


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    update_fn: StateUpdateFunction,
    output_schema: str,
    shared_entries: int = 0,
) -> DataFrame:
    """Apply ``update_fn`` per key and micro-batch, and return the stream of records it emits.

    ``update_fn`` takes the key's stored state records and its new records, and returns the records to store and the
    records to emit. Both lists must be small, so ``df`` should be reduced beforehand. Records are serialized as JSON
    because pandas would cast long integer columns containing nulls to floats.

    Passing a state store entry to Python takes milliseconds, far longer than a small update. If ``shared_entries`` is
    set, keys are hashed into that many entries. This number must not change for a given checkpoint.
    """

    def update_key_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_records = [json.loads(record) for pdf in pdfs for record in pdf["record"]]
        new_state, emitted = update_fn(
            json.loads(state.get[0]) if state.exists else [], new_records
        )
        state.update((json.dumps(new_state),))
        if emitted:
            yield pd.DataFrame({"records": [json.dumps(emitted)]})

    def update_shared_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        records_by_key, outputs = defaultdict(list), []
        for pdf in pdfs:
            for key, record in zip(
                pdf["key"].tolist(), pdf["record"].tolist(), strict=True
            ):
                records_by_key[key].append(record)
        # Each key's state is a separate JSON string, so it is only parsed if the key appears in this batch.
        state_by_key = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
        for key, new_records in records_by_key.items():
            new_state, emitted = update_fn(
                json.loads(state_by_key.get(key, "[]")),
                json.loads(f"[{','.join(new_records)}]"),
            )
            state_by_key[key] = json.dumps(new_state)
            outputs.append(json.dumps(emitted))
        state.update(
            (zlib.compress(json.dumps(state_by_key).encode(), zlib.Z_BEST_SPEED),)
        )
        # Emit empty lists too, since Spark buffers updated state entries in memory until it has enough output rows.
        yield pd.DataFrame({"records": outputs})

    record = F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS).alias("record")
    if shared_entries:
        entry = F.pmod(F.xxhash64(*keys), F.lit(shared_entries)).alias("entry")
        grouped = df.select(
            entry,
            F.to_json(F.struct(*keys), LOSSLESS_JSON_OPTIONS).alias("key"),
            record,
        ).groupBy("entry")
        update_state = update_shared_state
        state_schema = "records BINARY"
    else:
        grouped = df.select(*keys, record).groupBy(*keys)
        update_state = update_key_state
        state_schema = "records STRING"
    output_df = grouped.applyInPandasWithState(
        update_state,
        "records STRING",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    records_schema = ArrayType(StructType.fromDDL(output_schema))
    return output_df.select(
        F.inline(
            F.from_json(
                "records", records_schema, {**LOSSLESS_JSON_OPTIONS, "mode": "FAILFAST"}
            )
        )
    )
