"""The sentence index kept current from a stream of sightings, as a change log.

Each micro-batch writes its latest sighting of each (index, sentence) only.
The index is the last compacted table with the batches since then over it. When
those hold more than a tenth of its rows, they are merged into a new compacted
table. So a run reads that table and the changes since, never the whole
history, and rewrites the index only when enough has changed. All tables have
one row per (index, sentence); a key with very many sentences is spread like
any other rows.

The latest occurrence wins under fixed tie rules, so a repeated sighting, a
replayed batch or a repeated compaction changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import store
from newsloom.sources import schemas
from newsloom.sources.readers import read_table
from newsloom.streaming import state

OCCURRENCE = schemas.SIGHTING + ", sighted int"


class SentenceLog:
    """The index in ``work``, which starts as the table at ``index_path``."""

    def __init__(self, spark: SparkSession, index_path: str, work: str, compact_share: float = 0.1):
        self.spark = spark
        self.index_path = index_path
        self.work = work
        self.compact_share = compact_share

    def append(self, sightings: DataFrame, batch_id: int) -> None:
        """Write the latest sightings of one batch, in place of any earlier try."""
        state.write_batch(store.latest_occurrences(store.as_occurrences(sightings, sighted=True)),
                          f"{self.work}/changes", batch_id)

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """``(compacted index, changes since then)``."""
        compacted = state.read_state(self.spark, f"{self.work}/compacted", OCCURRENCE)
        upto = state.last_batch(compacted)
        if upto < 0:
            stored = store.sentence_entries(read_table(self.spark, self.index_path, schemas.SENTENCE_INDEX))
            base = store.as_occurrences(stored, sighted=False)
        else:
            base = compacted.where(F.col("batch") == upto).drop("batch")
        changes = state.read_state(self.spark, f"{self.work}/changes", OCCURRENCE)
        return base, changes.where(F.col("batch") > upto)

    def compact(self) -> bool:
        """Merge the changes into a new compacted table if they have grown enough; says whether they had."""
        base, changes = self._parts()
        rows = changes.count()
        if not rows or rows <= self.compact_share * base.count():
            return False
        merged = store.latest_occurrences(base.unionByName(changes.drop("batch")))
        state.write_batch(merged, f"{self.work}/compacted", state.last_batch(changes))
        return True

    def entries(self) -> DataFrame:
        """The index now, one row per (index, sentence)."""
        base, changes = self._parts()
        return store.latest_occurrences(base.unionByName(changes.drop("batch"))).drop("sighted")


def run_sentence_index_stream(spark: SparkSession, index_path: str, sightings_folder: str,
                              work: str, sightings_pattern: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all available sightings; returns the index after it
    as one row per (index, sentence)."""
    log = SentenceLog(spark, index_path, work)
    sightings = state.file_stream(spark, sightings_folder, schemas.SIGHTING, sightings_pattern,
                                  max_files_per_trigger)
    state.run_available(sightings, log.append, f"{work}/checkpoint")
    log.compact()
    return log.entries()
