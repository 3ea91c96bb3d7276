"""Corpus-preparation queries: each takes a SparkSession and the folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow.llm.contamination import with_benchmark_matches
from atlasflow.llm.labelled import labelled_sample
from atlasflow.llm.licences import find_licences
from atlasflow.llm.lines import drop_shared_lines
from atlasflow.llm.mixing import mix_sources
from atlasflow.llm.nearest import nearest_neighbours
from atlasflow.llm.phrases import collocations
from atlasflow.llm.quality import fit_quality, quality_score
from atlasflow.llm.shards import assign_shards
from atlasflow.llm.similar_texts import group_similar_texts
from atlasflow.llm.substrings import remove_repeated_passages
from atlasflow.llm.toxicity import fit_toxicity, toxicity
from atlasflow.llm.url_rules import UrlRule, judge_urls

#: Which parts of the crawl may be used.
URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _digest(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of 20-word windows, and a digest of the text that is kept."""
    cleaned = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", _digest("text").alias("kept_sha256"))


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines, lines dropped because a smaller document id holds them, and a digest of the text kept."""
    cleaned = drop_shared_lines(_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words inside 10-word windows of benchmark items, and which items these are."""
    found = with_benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"))


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the licence notices and texts it holds, with their similarity to the known wording."""
    return find_licences(_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: host, path, the longest URL rule that fits and whether the page may be used."""
    return judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words that the mix takes from it."""
    return mix_sources(_table(spark, source_dir, "documents"))


def _fold(folds: int):
    """A document's fold for held-out tests, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


#: Labelled texts that a classifier is fitted on, at most.
QUALITY_SAMPLE = 4096
TOXICITY_SAMPLE = 8000


def quality_model(spark: SparkSession, source_dir: str):
    """The quality classifier of this corpus; fold 0 of 5 is held out."""
    labels = _table(spark, source_dir, "labels").where(_fold(5) != 0)
    return fit_quality(labelled_sample(_table(spark, source_dir, "documents"), labels, "quality", QUALITY_SAMPLE))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the chance that it is of good quality, by the votes of similar labelled texts."""
    score = quality_score("text", quality_model(spark, source_dir))
    return (_table(spark, source_dir, "documents")
            .select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the chance that it is toxic, and the sentences to blame; fold 2 of 4 is held out."""
    documents = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").where(_fold(4) != 2)
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", TOXICITY_SAMPLE))
    return (documents.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), toxicity("text", model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
                    "found.sentences"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its distinct five-word runs and the smallest document id of its group of near copies."""
    return group_similar_texts(_table(spark, source_dir, "documents"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes and checksum, and its place in 16 shards that hold every source in proportion."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, source_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language."""
    return collocations(_table(spark, source_dir, "documents"))
