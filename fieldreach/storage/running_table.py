"""Upserts on plain Parquet: an incremental table that merges each batch exactly once."""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldreach.storage.files import Files, ManagedFolder
from fieldreach.storage.publish import write_partitioned

logger = logging.getLogger(__name__)

# Number of parts a table or partition may accumulate before the jobs compact it.
COMPACTION_INTERVAL = 16

_PARTITION_COLUMN = "section"


class IncrementalTable:
    """A Parquet table updated by merging batches. Supports a single writer and any number of readers.

    ``combine_fn`` reduces rows to one per key while preserving the schema, for example by summing counts or
    taking the latest record. Its result must not depend on how the input is split into batches.

    ``partition_expr`` derives a simple string value, such as a day, from the key. Each partition is stored, read and
    compacted independently, so the cost of a batch is bounded by the partitions it touches.

    Each merge writes a new Parquet directory, followed by a small commit file that is named after the batch and
    lists the table's active parts (data directories). A merge that fails before committing leaves the table unchanged.
    The commit also stores the writer's metadata in ``notes``, such as which files it has processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine_fn: Callable[[DataFrame], DataFrame],
        partition_expr: Column | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._combine = combine_fn
        self._section = partition_expr
        self._files = Files(spark)
        self._own_parts: dict[str, ManagedFolder] = {}

        commits = self._files.names_in(f"{path}/commits")
        self._batches = [unquote(commit.partition("-")[2]) for commit in commits]
        last_commit = (
            json.loads(self._files.read_text(f"{path}/commits/{commits[-1]}"))
            if commits
            else {}
        )
        self._parts: list[str] = last_commit.get("parts", [])
        self.notes: Mapping[str, Any] = last_commit.get("notes", {})

    @property
    def batches(self) -> tuple[str, ...]:
        """The IDs of the committed batches, oldest first."""
        return tuple(self._batches)

    @property
    def sections(self) -> set[str]:
        """The values of the non-empty partitions."""
        return set(map(_parse_partition_value, self._parts))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or the given partitions as of the last commit, with one row per key."""
        parts = self._parts_of(partitions)
        needs_merge = len(parts) > len(set(map(_parse_partition_value, parts)))
        return (
            self._combine(self._rows_in(parts)) if needs_merge else self._rows_in(parts)
        )

    def merge(
        self, batch_id: str, rows: DataFrame, rewrite_every: int = 1, **notes: Any
    ) -> bool:
        """Merge a batch with one row per key. Return False if ``batch_id`` is already committed.

        With ``rewrite_every=1``, every merge compacts the table into one directory. With a larger value, batches
        between compactions are appended as separate parts and merged on read, so the cost of frequent small
        batches scales with the batch size rather than the table size.
        """
        if batch_id in self._batches:
            logger.info("Skipped batch %s, which %s already holds", batch_id, self.path)
            return False
        to_compact = [
            name
            for name, count in Counter(map(_parse_partition_value, self._parts)).items()
            if count >= rewrite_every
        ]
        if to_compact:
            rows = self._combine(
                self._rows_in(self._parts_of(to_compact)).unionByName(rows)
            )
        self.replace(batch_id, rows, to_compact, **notes)
        return True

    def replace(
        self,
        batch_id: str,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows`` in a single commit."""
        replaced_parts = set(self._parts_of(partitions))
        if replaced_parts:
            self._discard_superseded_parts()
        batch_dir = ManagedFolder(
            self._files, f"{self.path}/parts", f"{len(self._batches):09d}"
        )
        if self._section is None:
            rows.write.mode("append").parquet(batch_dir.path)
            new_parts = [batch_dir.name]
        else:
            write_partitioned(
                rows.withColumn(_PARTITION_COLUMN, self._section),
                batch_dir.path,
                _PARTITION_COLUMN,
            )
            new_parts = [
                f"{batch_dir.name}/{name}"
                for name in self._files.names_in(batch_dir.path)
            ]

        parts = [part for part in self._parts if part not in replaced_parts] + new_parts
        notes = {**self.notes, **notes}
        temp_commit_path = f"{batch_dir.path}/_commit"
        self._files.write_text(
            temp_commit_path, json.dumps({"parts": parts, "notes": notes})
        )
        self._files.rename(
            temp_commit_path,
            f"{self.path}/commits/{len(self._batches):09d}-{quote(batch_id, safe='')}",
        )
        self._batches.append(batch_id)
        self._parts, self.notes = parts, notes
        self._own_parts |= dict.fromkeys(new_parts or [batch_dir.name], batch_dir)
        logger.info("Merged batch %s into %s", batch_id, self.path)

    def _parts_of(self, partitions: Collection[str] | None) -> list[str]:
        selected_partitions = self.sections if partitions is None else set(partitions)
        return [
            part
            for part in self._parts
            if _parse_partition_value(part) in selected_partitions
        ]

    def _rows_in(self, parts: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self.path}/parts/{part}" for part in parts)
        )

    def _discard_superseded_parts(self) -> None:
        """Delete this writer's parts that an earlier rewrite superseded. Deletion is deferred so readers can finish."""
        for part in self._own_parts.keys() - set(self._parts):
            batch_dir = self._own_parts.pop(part)
            batch_dir.discard(
                part.partition("/")[2]
                if batch_dir in self._own_parts.values()
                else None
            )


def _parse_partition_value(part: str) -> str:
    return part.partition("=")[2]
