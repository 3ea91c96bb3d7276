"""From raw documents to a training mix.

Each stage takes (spark, docs, source folder) and returns the documents that
are left, in the columns of ``documents``; the last adds how many copies of each
enter the mix.  ``run`` applies all stages, each to what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow.llm.contamination import with_benchmark_matches
from atlasflow.llm.lines import drop_shared_lines
from atlasflow.llm.mixing import mix_sources
from atlasflow.llm.packing import written
from atlasflow.llm.quality import quality_score
from atlasflow.llm.queries import quality_model
from atlasflow.llm.similar_texts import first_of_similar_texts


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that similar labelled texts vote down."""
    return docs.where(quality_score("text", quality_model(spark, source_dir)) >= 0.3)


def keep_first_of_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep a line that several documents hold in the first of them only."""
    left = drop_shared_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return first_of_similar_texts(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return with_benchmark_matches(docs, benchmark, result="__leak").where("__leak.n_hit = 0").drop("__leak")


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of the final mix, with their number of copies in it."""
    # Ids may repeat or be missing, so each row is known by a number of its own.
    rows = written(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    mix = mix_sources(rows, row_col="__row").where("taken > 0").select("__row", F.expr("CAST(taken DIV size AS INT)").alias("copies"))
    return rows.join(mix, "__row").drop("__row")


STAGES = [
    ("quality", keep_good_quality),
    ("shared lines", keep_first_of_shared_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
