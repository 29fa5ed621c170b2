"""The operators applied to the tables of a folder; each takes (spark, tables_root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    chat_format,
    conversation_repair,
    decontamination,
    language_mixture,
    line_templates,
    main_text,
    near_duplicates,
    neighbour_graph,
    quality_net,
    quality_rules,
    secrets,
)

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
GOOD_QUALITY = 0.3
RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ranks_path() -> str:
    """The rank file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each fixed kind, a digest of those spans, and all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    ratios = secrets.learn(secrets.labelled_samples(docs))
    found = secrets.find_secrets(docs, ratios).drop("text")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones outside the held-out fold."""
    held_out = language_mixture.is_held_out(F.col("doc_id"), QUALITY_HELD_OUT, QUALITY_FOLDS)
    docs = table(spark, root, "documents").select("doc_id", "text")
    net = quality_net.learn(docs, table(spark, root, "labels").filter(~held_out))
    scored = quality_net.score(docs, net)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= GOOD_QUALITY, 1).otherwise(0).alias("predicted")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation in the chat template, and what a reader of the template finds in it."""
    messages = chat_format.reply_chain(turns)
    read = chat_format.format_branches(messages).select(
        F.col("root").alias("conv_id"), "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(turns: DataFrame, keys: DataFrame) -> DataFrame:
    """What was wrong with every conversation, the cheapest edits that repair it and a digest of the result."""
    found = conversation_repair.repair(turns, keys)
    said = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    return found.withColumn("repaired_sha256", F.sha2(said, 256)).drop("turns")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    held_out = language_mixture.is_held_out(F.col("doc_id"), LANGUAGE_HELD_OUT, LANGUAGE_FOLDS)
    docs = table(spark, root, "documents")
    model = language_mixture.learn(docs.filter(~held_out))
    found = language_mixture.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token ids and decoded again: their number and digests of both."""
    both = byte_bpe.encode_and_decode(table(spark, root, "documents").select("doc_id", "text"), ranks_path())
    return both.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract(table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return quality_rules.judge(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every test item that a document holds; documents without one are left out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, table(spark, root, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_boilerplate(table(spark, root, "documents")).select("doc_id", "dropped_lines", "text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    vectors = table(spark, root, "embeddings")
    return neighbour_graph.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)
