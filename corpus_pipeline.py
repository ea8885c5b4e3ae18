"""From raw documents to a shuffled training corpus, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes every stage's result to the shared work folder before the next begins,
so a stage that fails can be repeated from its input. A stage's own work
tables are removed when the next one begins; by then its result is written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm.contamination import benchmark_hits
from newsloom.llm.jobs import table
from newsloom.llm.mixing import mixed_documents
from newsloom.llm.quality import quality
from newsloom.llm.shards import shuffled
from newsloom.llm.similar_texts import one_of_each
from newsloom.llm.tables import remove_tables, stored, tables_made
from newsloom.llm.words import with_plain_names


_work_tables: list[str] = []


def stage(function: Callable) -> Callable:
    """Removes the work tables of the stage before and notes those of this one."""
    @wraps(function)
    def begin(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_tables(spark, _work_tables)
        with tables_made() as made:
            result = function(spark, docs, data_dir)
        _work_tables.extend(made)
        return result

    return begin


@stage
def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    plain, names = with_plain_names(docs)
    rated = quality(docs, table(spark, data_dir, "labels"), scored=plain, text_col=names["text"])
    return rated.where("predicted = 1").select(*names.values()).toDF(*docs.columns)


@stage
def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their runs of five words."""
    return one_of_each(docs, shingle=5, percent=80)


@stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in a benchmark passage."""
    plain, names = with_plain_names(docs)
    found = benchmark_hits(plain, table(spark, data_dir, "benchmark"), list(names.values()), names["text"])
    return found.where("not contaminated").select(*names.values()).toDF(*docs.columns)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixed_documents(docs)


@stage
def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their ``shard`` and ``slot``."""
    return shuffled(docs, [F.col("doc_id"), F.xxhash64("text", "source", "lang")])


STAGES = [
    ("quality", drop_low_quality),
    ("similar texts", drop_similar),
    ("benchmark passages", drop_contaminated),
    ("mix of sources", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
