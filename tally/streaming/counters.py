"""Applying counter increments that arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tally.operators.counters import CounterStore
from tally.streaming.runner import start


def start_delta_apply(
    deltas: DataFrame,
    store: CounterStore,
    checkpoint: str,
    trigger: dict,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Apply each micro-batch of deltas to the counter store exactly once.

    The store's delta log remembers every applied (writer_id, batch_id,
    delta_id) and counts each once, so redelivered writer batches and
    replayed micro-batches change nothing. With ``compact_every``, every that
    many micro-batches the log is folded into a new snapshot.
    """
    store.ensure()

    def each_batch(batch: DataFrame, epoch: int) -> None:
        store.append_new_deltas(batch)
        if compact_every and (epoch + 1) % compact_every == 0:
            store.compact()

    return start(deltas.writeStream.foreachBatch(each_batch), checkpoint, trigger)
