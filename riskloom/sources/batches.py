"""Output directories for exactly-once ``foreachBatch`` writes."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from riskloom.sources.files import Location

_METADATA_FILE = "_note.json"


class BatchFolder:
    """A directory with one subdirectory per batch, committed atomically with its metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._root.make_folder()

    @contextlib.contextmanager
    def adding(self, batch_id: int) -> Iterator[tuple[Location, dict]]:
        """Yield a staging directory and metadata dict. Commit on exit unless the batch exists."""
        staging_dir = self._root / f"_{uuid.uuid4().hex}"
        metadata = {}
        yield staging_dir, metadata
        (staging_dir / _METADATA_FILE).create_json(metadata)
        if self._batch(batch_id).exists():
            staging_dir.remove()
        else:
            staging_dir.move_to(self._batch(batch_id))

    def note(self, batch_id: int) -> dict:
        """Return a batch's metadata, or an empty dict if the batch is not committed."""
        metadata_file = self._batch(batch_id) / _METADATA_FILE
        return metadata_file.read_json() if metadata_file.exists() else {}

    def notes(self) -> list[dict]:
        """Return the metadata of all batches, ordered by batch ID."""
        batch_ids = sorted(
            int(name.removeprefix("batch=")) for name in self._root.children()
        )
        return list(map(self.note, batch_ids))

    def _batch(self, batch_id: int) -> Location:
        return self._root / f"batch={batch_id}"
