"""Maintains a table of each post's latest published state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadmill.operators.groups import last_per_key
from threadmill.operators.joins import broadcast_if_small, fits_broadcast, measure
from threadmill.operators.messages import ARRIVAL_ORDER, get_valid_messages
from threadmill.schemas import ENVELOPE_SCHEMA, POST_COLUMNS, POSTS_SCHEMA
from threadmill.sources.folders import BatchLog, VersionedFolder
from threadmill.streaming.runner import process_available_batches

# Store each message's position so that an older, late-arriving one cannot overwrite a newer row.
_ROW_SCHEMA = StructType(
    [*POSTS_SCHEMA, *(ENVELOPE_SCHEMA[name] for name in ARRIVAL_ORDER)]
)


class LatestPosts:
    """Writes micro-batches to a change log; ``merge`` upserts all pending changes into the table.

    Table version n contains all batches before batch n, so no batch is merged twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._changes = BatchLog(spark, f"{folder}/changes", _ROW_SCHEMA)
        self._table = VersionedFolder(spark, f"{folder}/table", _ROW_SCHEMA)
        self._progress = f"{folder}/progress"

    def run(self, messages_df: DataFrame, merge: bool = True) -> None:
        """Log the available changes and optionally merge them into the table.

        Frequent runs can skip the merge to avoid rewriting files; reads still see pending changes.
        """
        process_available_batches(
            get_valid_messages(messages_df, POST_COLUMNS),
            self._progress,
            self._log_changes,
        )
        if merge:
            self.merge()

    def merge(self) -> None:
        """Upsert pending changes, rewriting only the files that contain a changed post."""
        pending_batch_ids = self._waiting()
        if not pending_batch_ids:
            return
        if self._table.version():
            changes = _ChangeSet(self._changes.read(pending_batch_ids))
            self._table.revise(
                changes.ids, changes.apply, version=pending_batch_ids[-1] + 1
            )
        else:
            self._table.replace(
                self._newest(pending_batch_ids), version=pending_batch_ids[-1] + 1
            )

    def read(self) -> DataFrame:
        pending_batch_ids = self._waiting()
        if not self._table.version():
            latest_df = self._newest(pending_batch_ids)
        elif pending_batch_ids:
            latest_df = _ChangeSet(self._changes.read(pending_batch_ids)).apply(
                self._table.read()
            )
        else:
            latest_df = self._table.read()
        return latest_df.select(*POST_COLUMNS, col("msg_timestamp").alias("updated_at"))

    def _log_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.record(
            batch_id, lambda: last_per_key(batch_df, ["id"], ARRIVAL_ORDER)
        )

    def _waiting(self) -> list[int]:
        return self._changes.batch_ids_from(self._table.version())

    def _newest(self, batch_ids: list[int]) -> DataFrame:
        changes_df = self._changes.read(batch_ids)
        return (
            changes_df
            if len(batch_ids) < 2
            else last_per_key(changes_df, ["id"], ARRIVAL_ORDER)
        )


class _ChangeSet:
    def __init__(self, changes_df: DataFrame):
        self._rows = changes_df
        self._id_bytes = measure(changes_df, "id")
        self.ids = broadcast_if_small(changes_df.select("id"), self._id_bytes)

    def apply(self, target_df: DataFrame) -> DataFrame:
        if not fits_broadcast(self._id_bytes):
            return last_per_key(
                target_df.unionByName(self._rows), ["id"], ARRIVAL_ORDER
            )
        # The changed ids are small enough to broadcast, so unchanged rows avoid a shuffle.
        candidates_df = target_df.join(self.ids, "id", "left_semi").unionByName(
            self._rows
        )
        unchanged_df = target_df.join(self.ids, "id", "left_anti")
        return unchanged_df.unionByName(
            last_per_key(candidates_df, ["id"], ARRIVAL_ORDER)
        )
