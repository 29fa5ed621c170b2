"""Dropping boilerplate lines by the templates that recur across documents.

A fixed-depth tree sorts lines by their number of tokens and their leading tokens; tokens
with a digit count as variable from the start. Within a leaf, a token stays in the template
if enough documents have it at its place, and is a variable field otherwise. Lines with the
same template belong together, and a template that enough documents hold is boilerplate.

Copies of one text would make its own lines recur. Almost all that a copy says is said as
often as there are copies, while other documents have text of their own around boilerplate.
So the lines of a document are ranked by how often they occur, and the one that ends its
rarest sixth tells how many such documents there are. Each counts as that fraction of one.
A line is recognised by three tokens at its start, middle or end, as near copies differ in
single words.

All of it is counting by key: Spark reduces the counts before it moves them, so a line that
a third of all documents share is no more work for one task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import use_shared_checkpoints

# Documents that must hold a template for it to be boilerplate.
DOCUMENTS = 10
# Leading tokens that choose the leaf.
DEPTH = 3
# Lines of fewer tokens are never boilerplate.
LEAST_TOKENS = 3
# Share of its tokens that a template must fix.
FIXED = 0.6
# Share of a document's words that are as rare as the document itself.
OWN = 1 / 6
# Leaves that are sent to every executor, of 8 bytes each, so that lines needn't move to meet them.
MOST_SENT = 1_000_000
# Stands for a token with a digit; no token is empty.
VARIABLE = ""
# A document is known by digests of its key and its text, so repeated keys don't mix texts.
DOCUMENT = ["_key", "_digest"]


def tokens_of(line: Column) -> Column:
    """The tokens between white space; one with a digit is a variable field."""
    words = F.filter(F.split(line, r"\s+"), lambda t: t != "")
    return F.when(line.rlike("[0-9]"), F.transform(words, lambda t: F.when(t.rlike("[0-9]"), VARIABLE).otherwise(t))).otherwise(words)


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.withColumns({"_key": F.xxhash64(F.col(key).isNull(), F.col(key)), "_digest": F.xxhash64(F.col(text))})


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line of enough tokens with its document, place, tokens and leaf."""
    own = _identified(docs, key, text).filter(F.col(text).isNotNull()).select(*DOCUMENT, F.col(text).alias("_text"))
    # Characters weigh words well enough, and needn't be split for it.
    lines = own.select(*DOCUMENT, F.length("_text").alias("_all"), F.posexplode(F.split("_text", "\n")).alias("_place", "_line"))
    lines = lines.select(*DOCUMENT, "_all", "_place", F.length("_line").alias("_length"), F.inline(F.array(F.struct(tokens_of(F.col("_line")).alias("_tokens")))))
    return lines.filter(F.size("_tokens") >= LEAST_TOKENS).withColumn("_leaf", F.xxhash64(F.size("_tokens"), F.slice("_tokens", 1, DEPTH)))


def _enough(df: DataFrame, keys: list[str], documents: int) -> DataFrame:
    """The values of ``keys`` that documents of so much weight have."""
    return df.groupBy(*keys).agg(F.sum("_weight").alias("_sum")).filter(F.col("_sum") >= documents - 1e-6).select(*keys)


def document_weights(slim: DataFrame, documents: int) -> DataFrame:
    """_weight of every document with a line that occurs often: one over the number of
    documents that say most of the same. Other documents weigh 1."""
    anchors = slim.select(*DOCUMENT, "_all", "_place", "_length", F.explode("_anchors").alias("_anchor"))
    often = anchors.groupBy("_anchor").agg(F.count("*").alias("_count")).filter(F.col("_count") >= documents)
    common = anchors.join(often, "_anchor").groupBy(*DOCUMENT, "_all", "_place", "_length").agg(F.max("_count").alias("_count"))
    ranked = common.groupBy(*DOCUMENT, "_all").agg(F.sort_array(F.collect_list(F.struct("_count", "_length"))).alias("_common"), F.sum("_length").alias("_shared"))
    # From the rarest on, until a sixth of the text is passed. What isn't common occurs once.
    start = F.struct((F.col("_all") - F.col("_shared")).cast("long").alias("read"), F.lit(1).cast("long").alias("count"))
    end = F.aggregate("_common", start, lambda done, line: F.struct(
        (done["read"] + line["_length"]).alias("read"), F.when(done["read"] < OWN * F.col("_all"), line["_count"]).otherwise(done["count"]).alias("count")
    ))
    return ranked.select(*DOCUMENT, (1 / end["count"]).alias("_weight"))


def boilerplate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """_key, _digest and places (of boilerplate lines, from 0). Documents without one are left out."""
    use_shared_checkpoints(docs.sparkSession)
    lines = _lines(docs, key, text)
    half, size = F.floor(F.size("_tokens") / 2).cast("int"), F.size("_tokens")
    anchors = F.array("_leaf", F.xxhash64(F.lit("middle"), size, F.slice("_tokens", half, F.lit(DEPTH))), F.xxhash64(F.lit("end"), size, F.slice("_tokens", -DEPTH, DEPTH)))
    slim = lines.select(*DOCUMENT, "_all", "_place", "_length", anchors.alias("_anchors")).checkpoint()
    weights = document_weights(slim, documents).checkpoint()
    weighed = lambda rows: rows.join(weights, DOCUMENT, "left").fillna(1.0, ["_weight"])

    leaves = slim.select(*DOCUMENT, F.get("_anchors", F.lit(0)).alias("_leaf"))
    often = leaves.groupBy("_leaf").count().filter(F.col("count") >= documents).select("_leaf")
    open_leaves = _enough(weighed(leaves.join(often, "_leaf").distinct()), ["_leaf"], documents).checkpoint()
    open_leaves = F.broadcast(open_leaves) if open_leaves.count() <= MOST_SENT else open_leaves
    found = weighed(lines.select(*DOCUMENT, "_place", "_leaf", "_tokens").join(open_leaves, "_leaf"))
    fields = found.select(*DOCUMENT, "_weight", "_place", "_leaf", F.posexplode("_tokens").alias("_at", "_token"))
    # Odd for a word, even for a variable field.
    field = F.shiftleft(F.xxhash64("_leaf", "_at", "_token"), 1) + F.when(F.col("_token") == VARIABLE, 0).otherwise(1)
    fields = fields.select(*DOCUMENT, "_weight", "_place", "_leaf", field.alias("_field")).checkpoint()

    fixed = _enough(fields.filter("_field % 2 != 0"), ["_field"], documents).withColumn("_fixed", F.lit(1))
    part = F.when(F.col("_fixed") == 1, F.shiftright(F.xxhash64("_field"), 20)).otherwise(0)
    templates = fields.join(fixed, "_field", "left").groupBy(*DOCUMENT, "_weight", "_place", "_leaf").agg(
        F.count("*").alias("_n"), F.count("_fixed").alias("_fixed"), F.sum(part).alias("_sum")
    )
    # A repeated row brings its fields again; the mean stays the same.
    templates = templates.filter(F.col("_fixed") >= FIXED * F.col("_n")).select(*DOCUMENT, "_weight", "_place", "_leaf", F.expr("_sum div _n").alias("_template")).checkpoint()
    each = templates.select(*DOCUMENT, "_weight", "_leaf", "_template").distinct()
    recurring = templates.join(_enough(each, ["_leaf", "_template"], documents), ["_leaf", "_template"])
    return recurring.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list("_place")).alias("places"))


def drop_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the texts, and with ``dropped_lines``,
    their number.

    Every other line stays as it is and in order. Documents of nothing but boilerplate stay
    whole, as do null and empty texts. Repeated rows are treated alike, and texts under one
    key each for themselves. An existing column ``dropped_lines`` is replaced."""
    found = boilerplate_lines(docs, key, text, documents).withColumnRenamed("places", "_places")
    joined = _identified(docs, key, text).join(found, DOCUMENT, "left")
    # Both lists are in order: the lines between two places are taken at once.
    lines = F.split(text, "\n")
    bounds = F.concat(F.array(F.lit(-1)), F.col("_places"), F.array(F.size(lines)))
    joined = joined.withColumns({"_lines": F.when(F.col("_places").isNotNull(), lines), "_bounds": bounds})
    between = F.transform(F.slice("_bounds", 2, 1 << 30), lambda end, i: F.slice("_lines", F.get("_bounds", i) + 2, end - F.get("_bounds", i) - 1))
    joined = joined.withColumn("_rest", F.array_join(F.flatten(between), "\n"))
    cleaned = F.col("_rest").rlike(r"\S")
    counted = F.when(cleaned, F.size("_places")).otherwise(0).cast("long")
    kept = joined.withColumns({"dropped_lines": counted, text: F.when(cleaned, F.col("_rest")).otherwise(F.col(text))})
    return kept.select(*docs.columns, *([] if "dropped_lines" in [c.lower() for c in docs.columns] else ["dropped_lines"]))
