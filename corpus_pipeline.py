"""From raw documents to a mixed, tokenized training corpus.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), works on
all that the one before it kept, and returns documents; the last returns their
tokens.  ``run`` applies them to the documents of a folder of tables and writes
what each stage returns to the shared work folder before the next one starts, so
a lost executor never sets a run back by more than a stage.

Null and empty texts are documents like any other, with equal texts.  Ids should
be unique; rows repeated with one id and text, or without an id and with one text,
count as copies, of which one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import jobs
from scriptorium.llm.exact_dedup import exact_duplicates
from scriptorium.llm.mixing import in_mix_order, mix_sources
from scriptorium.sources.media import join_in_place
from scriptorium.sources.tables import save, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = jobs.score_toxicity(docs, labels, score_col="_toxicity")
    return scored.where(F.col("_toxicity") < jobs.TOXIC_FROM).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the largest id.  Of rows repeated with
    that id and text, one stays; only these are brought together."""
    rows = exact_duplicates(docs, keep="largest").groupBy(_id_and_text(F.col("text_sha256")).alias("_key"))
    marked = save(rows.agg(F.min("kept").alias("kept"), F.count("*").alias("rows")).where("NOT kept OR rows > 1"), "copies")
    keyed = docs.withColumn("_key", _id_and_text(F.sha2(F.coalesce("text", F.lit("")), 256)))
    repeated = join_in_place(keyed, marked.where("kept").select("_key"), "_key").dropDuplicates(["_key"])
    others = join_in_place(keyed, marked.select("_key"), "_key", how="left_anti")
    return others.select(*docs.columns).unionByName(repeated.select(*docs.columns))


def _id_and_text(sha256: Column) -> Column:
    """A key for rows of one id, or none, and one text."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), sha256)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.  An
    id on several texts goes only if all of them are copies of others; rows
    without an id stay."""
    groups = jobs.near_copies(docs.select("doc_id", "text")).groupBy("doc_id")
    copies = groups.agg(F.min(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy").select("doc_id")
    return join_in_place(docs, copies, "doc_id", how="left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in shuffled order."""
    mixed = mix_sources(docs, jobs.SOURCE_WEIGHTS, shards=jobs.SHARDS)
    return in_mix_order(mixed).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, with digests that tell whether two runs agree."""
    return jobs.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the corpus made from ``folder``'s documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
