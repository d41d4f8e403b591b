"""The committed state of a dataset, stored as one small numbered metadata file per version."""

from dataclasses import dataclass, field
from typing import NamedTuple


class StreamBatch(NamedTuple):
    """One micro-batch of a named stream. ``query_id`` changes if the checkpoint is lost."""

    stream: str
    number: int
    query_id: str = ""


class StreamReset(RuntimeError):
    """Raised when a stream restarts from scratch after committing batches to the dataset."""


@dataclass(frozen=True)
class Version:
    """Snapshot of table definitions, folders, row counts, counters and each stream's last batch."""

    number: int = 0
    definitions: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)
    batches: dict[str, list | None] = field(default_factory=dict)

    def includes(self, batch: StreamBatch | None) -> bool:
        """Return whether the batch has already been applied.

        If a stream loses its checkpoint, its batch IDs restart at zero and are not comparable.
        Neither skipping nor applying its batches is then safe, so this raises ``StreamReset``.
        """
        if batch is None or not self.batches.get(batch.stream):
            return False
        last_batch = StreamBatch(*self.batches[batch.stream])
        if last_batch.query_id != batch.query_id:
            raise StreamReset(
                f"the stream {batch.stream} has lost its progress after batch {last_batch.number};"
                " restore that, or call Dataset.forget_stream to apply its input anew"
            )
        return last_batch.number >= batch.number
