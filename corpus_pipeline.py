"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the one before it kept, and returns
documents again; the last returns the packed pieces. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from barwright.llm.decontamination import drop_contaminated
from barwright.llm.packing import pack_documents
from barwright.llm.quality import fit_quality, keep_good_documents
from barwright.llm.repeated_text import drop_repeated_text
from barwright.llm.simhash import keep_one_per_group
from barwright.llm.tokens import read_tokenizer
from barwright.session import job_dir
from barwright.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, does not reject."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return keep_good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes and more that an earlier one has."""
    return drop_repeated_text(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of the documents in training sequences of 1,024 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeats),
    ("benchmark_copies", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
