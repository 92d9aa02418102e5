"""The corpus operators applied to a folder of tables.

Each job takes (spark, folder), reads whole tables from it and returns one row
per input row with what the operator found, texts and lists as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm.bpe import add_decoded, add_token_ids
from scriptorium.llm.embedding_dedup import near_vectors
from scriptorium.llm.exact_dedup import exact_duplicates
from scriptorium.llm.fill_middle import fill_in_middle, restored
from scriptorium.llm.mixing import mix_sources
from scriptorium.llm.quality import add_grades, learn_grades
from scriptorium.llm.secret_scan import add_secrets
from scriptorium.llm.sharding import even_topology, place_documents
from scriptorium.llm.simhash import add_fingerprint, near_duplicates
from scriptorium.llm.toxicity import add_toxicity, learn_toxicity
from scriptorium.llm.url_filter import Rule, judge_urls, labels_from_rules
from scriptorium.sources.tables import save, table_path

# A text is rejected from this toxicity score on.
TOXIC_FROM = 0.3
# Quality grades: 0 poor text, 1 good but toxic, 2 good.
GRADES = 3
SHARDS = 8
SOURCE_WEIGHTS = [5, 2, 1]
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, from which no labels are learnt."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint over 3-word shingles, and the
    smallest id among its near copies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_copies(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose fingerprints are linked by 2 bits or fewer."""
    prints = save(add_fingerprint(docs, words=3).select("doc_id", "fingerprint"), "prints")
    return near_duplicates(prints, max_bits=2)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected quality grade: 0 for poor text, 1 for good
    text that is toxic, 2 for good text.  ``kept`` marks texts to keep for their
    writing.  Grades are learnt from labels outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ratings = _table(spark, folder, "labels").where(~held_out()).select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade")
    )
    graded = add_grades(docs, learn_grades(docs, ratings, GRADES))
    return graded.select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        F.col("tail_probabilities")[0].alias("p_grade_1_up"),
        F.col("tail_probabilities")[1].alias("p_grade_2"),
        (F.col("tail_probabilities")[0] >= 0.5).alias("kept"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of
    what they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(docs).drop("token_ids")


def token_digests(docs: DataFrame) -> DataFrame:
    """Documents encoded and decoded again, with digests of both."""
    encoded = add_token_ids(docs.select("doc_id", "text"), tokenizer_path())
    return add_decoded(encoded.drop("text"), tokenizer_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict, learnt from labels outside
    the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, _table(spark, folder, "labels")).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def score_toxicity(docs: DataFrame, labels: DataFrame, score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, by a model learnt from them and ``labels``."""
    return add_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())), score_col=score_col)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked: by the longest rule
    that fits, else by a model that learnt from some of the addresses that
    rules judge."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labelled = save(labels_from_rules(pages, URL_RULES), "judged-urls")
    judged = judge_urls(pages, URL_RULES, labelled)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard after one more is
    added.  The id and the number of shards alone decide."""
    placed = place_documents(_table(spark, folder, "documents"), even_topology(SHARDS))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    scanned = add_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return scanned.select(
        "doc_id", number("assign"), number("access"), number("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2
    and 1 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, SOURCE_WEIGHTS, shards=SHARDS).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.size("mix.copies")).alias("taken"),
        F.col("mix.copies.shard").alias("shards"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near copies with its label, and the smallest id
    among those linked."""
    return near_vectors(_table(spark, folder, "embeddings"), min_cosine=0.93)


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as fill-in-the-middle training sees it, and whether the
    text comes back from that."""
    docs = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )
