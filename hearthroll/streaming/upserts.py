"""A keyed, merge-on-read table that supports batch upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthroll.functions.sql import with_columns, over, union_all
from hearthroll.scale.joins import estimated_bytes
from hearthroll.sinks.publication import Publication

MAX_LAYERS = 8


class UpsertTable:
    """A published table with one row per key, taken from the latest batch or combined by a custom ``merge`` function.

    Each batch is written as a layer containing only its own rows, so write cost does not grow with the table. Once
    there are ``max_layers``, the next batch compacts the newest layers. An older layer is rewritten only when the newer
    ones total at least half its size, so small batches do not trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_layers: int = MAX_LAYERS,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.publication = Publication(spark, folder)
        self._key = key
        self._max_layers = max_layers
        self._merge = merge or self._latest

    @property
    def _layers(self) -> list[str]:
        return self.publication.notes.get("layers", [])

    @property
    def is_empty(self) -> bool:
        """Whether no batch has been committed yet."""
        return not self._layers

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self.publication.notes.get("batch_id", -1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. A stream that stops right after the commit replays the batch."""
        return batch_id <= self.last_batch

    def read(self) -> DataFrame:
        """Return the current row for each key. The table must not be empty."""
        return self._flatten([self.publication.read(layer) for layer in self._layers])

    def upsert(
        self, df: DataFrame, batch_id: int, replace: bool = False, **metadata: object
    ) -> None:
        """Upsert a batch with one row per key and commit ``metadata`` with it. If ``replace`` is set, overwrite the table."""
        layers = [] if replace else list(self._layers)
        read_layer = self.publication.read
        if len(layers) >= self._max_layers:
            to_compact = [read_layer(layers.pop())]
            while layers and estimated_bytes(read_layer(layers[-1])) <= 2 * sum(
                map(estimated_bytes, to_compact)
            ):
                to_compact.insert(0, read_layer(layers.pop()))
            df = self._flatten([*to_compact, df])
        layer_name = f"batch-{batch_id}"
        self.publication.publish(
            {layer_name: df},
            keep=layers,
            layers=[*layers, layer_name],
            batch_id=batch_id,
            **metadata,
        )

    def _flatten(self, layers: Sequence[DataFrame]) -> DataFrame:
        df = union_all(
            *(
                with_columns(layer, _age=str(age))
                for age, layer in enumerate(reversed(layers))
            )
        )
        return (self._merge(df) if len(layers) > 1 else df).drop("_age")

    def _latest(self, df: DataFrame) -> DataFrame:
        return with_columns(df, _age=f"row_number() {over(self._key, '_age')}").filter(
            "_age = 1"
        )
