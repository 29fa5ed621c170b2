"""From raw documents to token ids for training, in stages that each write a table.

Every stage takes (spark, docs, tables_root) and works on what the stage before it kept.
``run`` writes each result as Parquet below the session's shared folder and reads it again,
so a lost executor costs a stage's tasks and never the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, decontamination, language_mixture, line_templates, near_duplicates
from blotter.llm.queries import ranks_path, table
from blotter.session import fresh_path

# How well a mixture of known languages must explain a text, per n-gram, against evenly
# spread n-grams. Unseen n-grams alone come to about -4, short texts full of numbers to -1.
FOREIGN = -2.0
# Share of their word shingles, in percent, from which two documents are near duplicates.
ALIKE = 80


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one or more of the languages that the labelled ones are in.

    Texts without a letter go, and those whose n-grams are foreign to every mixture of these
    languages."""
    model = language_mixture.learn(docs)
    found = language_mixture.identify(docs, model)
    return found.filter((F.col("lang_pred") != language_mixture.UNDETERMINED) & (F.col("fit") > FOREIGN)).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without recurring lines, their number of characters brought up to date."""
    cleaned = line_templates.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.

    Rows without an id all stay, and of several rows with the same id and text one does."""
    kept = near_duplicates.near_duplicates(docs, percent=ALIKE).filter("kept").select("doc_id")
    found = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return found.unionByName(docs.filter(F.col("doc_id").isNull()))


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no test item."""
    return decontamination.find_leaks(docs, table(spark, root, "benchmark")).filter(F.size("leaks") == 0).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as token ids, and whether the ids give back the text."""
    both = byte_bpe.encode_and_decode(docs, ranks_path())
    return both.select(
        "doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"),
    )


STAGES = [
    ("language", in_known_language),
    ("boilerplate", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("test_items", without_test_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last table written."""
    docs = table(spark, root, "documents")
    folder = fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
