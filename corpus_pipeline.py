"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the stage before it kept, written as Parquet and read again, so
a stage that fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.llm.decontamination import without_contaminated
from panelwright.llm.near_duplicates import near_duplicates
from panelwright.llm.packing import pack_documents
from panelwright.llm.personal_data import mask_personal_data
from panelwright.llm.quality_rules import judge_quality
from panelwright.llm.storage import stored
from panelwright.llm.tokens import default_vocabulary
from panelwright.sources.tables import read_table


def kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents with a verdict to keep them; each row once, in its old columns."""
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return kept(docs, judge_quality(docs, read_table(spark, sf_dir, "labels")))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return kept(docs, near_duplicates(docs)).dropDuplicates(["doc_id"])


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    masked = mask_personal_data(docs)
    return masked.selectExpr(*("cast(length(text) as bigint) as n_chars" if x == "n_chars" else f"`{x}`" for x in docs.columns))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences of 1024."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
