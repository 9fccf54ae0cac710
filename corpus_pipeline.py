"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve their input columns, regardless
of name. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmood.llm.corpus import read_table
from reelmood.llm.decontamination import Decontamination
from reelmood.llm.lines import LineDedup
from reelmood.llm.packing import BestFitPacking
from reelmood.llm.quality import QualityRules, train_line_model
from reelmood.llm.simhash import SimHash
from reelmood.runtime.scratch import resolve_output_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, short, repetitive or mostly boilerplate.

    The line model is trained on the labelled documents in ``sf_dir``. Filtering depends only on
    the text, so null ids and duplicate rows get no special treatment.
    """
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return QualityRules(train_line_model(training_docs, labels)).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line; drop documents that lose all words.

    Null ids sort first. Null and empty texts are unchanged, and duplicate rows get the same edits.
    """
    return LineDedup().deduplicate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near duplicates.

    Identical rows count as duplicates, and all texts without words form one cluster.
    """
    return SimHash().deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap with the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Ids may be null.
    """
    return Decontamination().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence, including duplicate rows and null ids.

    A text without words yields one row with no sequence. Ties in chunk length are broken by id.
    """
    return BestFitPacking().apply(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage>`` and read back by the next.
    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    base_dir = resolve_output_path(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
