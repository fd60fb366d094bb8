"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns what it
keeps, with the same columns; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm import near_duplicates, packing, passages, quality_rules, toxicity
from wardstat.llm.jobs import vocabulary
from wardstat.session import scratch_dir
from wardstat.sources.tables import table_path


def _set_aside(docs: DataFrame) -> DataFrame:
    """The id and text of the documents; all other columns travel in ``_others``, where no operator changes them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(None).cast("int").alias("_"), *others).alias("_others"))


def _taken_up(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with their own columns again."""
    return docs.select(*(F.col(c if c in ("doc_id", "text") else f"_others.`{c}`") for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return _taken_up(quality_rules.keep_documents(_set_aside(docs)), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _taken_up(toxicity.score_toxicity(_set_aside(docs), model).where("score < 0.3"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest id, or any if none has an id.

    Ids may repeat or be missing, so each row gets a key of its own, stored to be the same at every reading.
    """
    stored = scratch_dir(spark, "keyed")
    _set_aside(docs).withColumn("_row", F.monotonically_increasing_id()).write.parquet(stored)
    keyed = spark.read.parquet(stored)
    groups = near_duplicates.group_near_duplicates(keyed, id_column="_row").select("_row", "component_id")
    firsts = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return _taken_up(keyed.join(firsts, "_row", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too; ``n_chars``, if there, follows the text."""
    cut = passages.remove_repeated_passages(_set_aside(docs))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        length = F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("_others.n_chars"))
        cut = cut.withColumn("_others", F.col("_others").withField("n_chars", length))
    return _taken_up(cut, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 ids."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next begins."""
    docs, stored = spark.read.parquet(table_path(sf_dir, "documents")), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
