"""Operators on documents, with nulls, empty texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import byte_bpe, decontamination, language_mixture, line_templates, near_duplicates, quality_net, secrets
from blotter.operators import components

DOCS = "doc_id long, text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sta", "ve") for b in ("ba", "do", "fi", "gu", "pen", "tor", "xi", "zu")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_token_ids_equal_tiktoken_and_decode_exactly(spark, ranks):
    rng = random.Random(1)
    texts = [None, "", " ", "a  b   c \n\n d", "don't I'll 123 <|endoftext|>", "aaaa" * 5000, "é 　日本語 \x00"]
    texts += ["".join(rng.choice("ab c\n\té1!'sthe ") for _ in range(rng.randrange(80))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("Token_IDs", F.lit(1))
    with open(ranks, "rb") as file:
        table = byte_bpe.read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    for row in byte_bpe.encode_and_decode(docs, ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    parts = byte_bpe.decode(byte_bpe.encode(docs.drop("Token_IDs"), ranks), ranks)
    assert all(bytes(r["decoded"]) == (texts[r["doc_id"]] or "").encode() for r in parts.collect())


def test_every_token_is_the_encoding_of_its_own_bytes(ranks):
    with open(ranks, "rb") as file:
        own = byte_bpe.encoder(file.read())
    tokens = [t for t in own.pieces if t]
    assert own.merge(tokens) == [own.packed[t] for t in tokens]


def by_hand(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    """Set size and component of each document, by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in texts}


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_equal_all_pairs(spark, percent):
    rng = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one two", 4: "One  TWO", 5: "É one", 6: "é one"}
    for group in range(12):
        words = prose(group, 120).split()
        for _ in range(12):
            own = list(words)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = rng.choice(["new", "other", "words"])
            texts[len(texts)] = " ".join(own[: rng.choice([len(own), len(own), 110])])
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("key", F.lit("x")).withColumn("bands", F.lit(None).cast("int"))
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, percent=percent).collect()}
    expected = by_hand(texts, percent)
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == expected
    assert all(r["kept"] == (r["component_id"] == k) for k, r in found.items())
    assert near_duplicates.near_duplicates(docs.limit(0)).isEmpty()


def test_large_buckets_are_dealt_and_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DEALT", 3)
    body = prose(3, 120).split()
    # Made up: a chain of texts, each like the next but ever less like the first.
    texts = {i: " ".join([*(f"new{k}" for k in range(2 * i)), *body[2 * i :]]) for i in range(30)}
    members = near_duplicates.sketches(spark.createDataFrame(list(texts.items()), DOCS), "doc_id", "text", 5, 85)
    members = members.withColumn("component", F.col("key") % 20).withColumn("band", F.col("key") % 2)
    found = [tuple(r) for r in near_duplicates.pairs_in_buckets(members, 85).collect()]
    linked = {(a, b) for a in texts for b in texts if a < b and by_hand({a: texts[a], b: texts[b]}, 85)[b][1] == a}
    assert len(found) == len(set(found)) and all(a < b and (b - a) % 2 == 0 and (b - a) % 20 for a, b in found)
    assert {(a, b) for a, b in linked if (b - a) % 2 == 0 and (b - a) % 20} <= set(found)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == by_hand(texts, 85)


def test_one_of_two_documents_of_similarity_082_stays(spark):
    words = prose(1, 104).split()
    changed = [w if i not in (20, 60) else "new" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, prose(2, 104))], DOCS)
    assert {r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_rows_without_an_id_stay_and_repeated_rows_stay_once(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (3, None), (3, None), (None, prose(2, 50)), (None, None)]
    found = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([rows[0], rows[3], *rows[5:]], key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(500, 600)] + [(7, 7), (3, 2), (None, 4)]
    found = dict(map(tuple, components.connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 61)} | {i: 500 for i in [*range(501, 600), 1000]}


def test_recurring_lines_go_and_copies_stay_whole(spark):
    rows = [(i, f"{prose(i, 30)}\nPage {i} of 9 all rights reserved here\n{prose(i + 100, 30)}") for i in range(15)]
    copies = [(100 + i, f"{prose(500, 20)}\n{prose(501, 20)}") for i in range(12)]
    odd = [(200, None), (201, ""), (202, "\n\n"), (203, "Page"), (None, "Page 1 of 9 all rights reserved here")]
    docs = spark.createDataFrame(rows + copies + odd, DOCS).withColumn("dropped_lines", F.lit("x"))
    found = {r["doc_id"]: r for r in line_templates.drop_boilerplate(docs).collect()}
    assert len(found) == len(rows + copies + odd)
    for key, text in rows:
        first, _, last = text.split("\n")
        assert (found[key]["text"], found[key]["dropped_lines"]) == (f"{first}\n{last}", 1)
    assert all(found[key]["text"] == text for key, text in copies + odd)


def test_recurring_lines_go_from_short_documents_but_not_from_copies(spark):
    shared = prose(700, 16)
    short = [(i, f"{shared}\n{prose(i, 4)}") for i in range(15)]
    only = [(50, shared)]
    # Made up: near copies that differ in one line of eight, so each has a line of its own.
    body = [prose(800 + i, 30) for i in range(8)]
    near = [(100 + i, "\n".join([*body[:-1], f"{prose(900 + i, 4)} {body[-1]}", shared])) for i in range(14)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(spark.createDataFrame(short + only + near, DOCS)).collect()}
    assert found == dict(only) | {key: text.replace(f"{shared}\n", "").replace(f"\n{shared}", "") for key, text in short + near}


def test_boilerplate_goes_from_repeated_rows_and_repeated_keys(spark):
    line = "All rights to this text belong to its authors"
    rows = [(i, f"{prose(i, 30)}\n{line}") for i in range(12)]
    rows += [rows[0], rows[0], (1, f"{prose(50, 30)}\n{line}\n{prose(51, 9)}"), (None, f"{prose(60, 30)}\n{line}"), (None, f"{line}\n{prose(61, 30)}")]
    found = line_templates.drop_boilerplate(spark.createDataFrame(rows, DOCS)).select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(k, t.replace(f"\n{line}", "").replace(f"{line}\n", "")) for k, t in rows], key=str)
    assert line_templates.drop_boilerplate(spark.createDataFrame([], DOCS)).count() == 0


def test_many_near_copies_keep_their_lines(spark):
    body = [prose(800 + i, 20).split() for i in range(6)]
    rng = random.Random(8)
    # Made up: every copy has other words in a few places, sometimes at the start of a line.
    rows = [(i, "\n".join(" ".join(rng.choice(WORDS) if rng.random() < 0.03 else w for w in line) for line in body)) for i in range(400)]
    found = line_templates.drop_boilerplate(spark.createDataFrame(rows, DOCS)).select("doc_id", "text").collect()
    assert sorted(map(tuple, found)) == rows


def test_rows_of_different_numbers_stay(spark):
    rows = [(i, f"{prose(i, 30)}\n{i} {i * 7} {i * 31}\n* * {prose(3, 5)}") for i in range(15)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {key: text.rsplit("\n", 1)[0] for key, text in rows}


def test_leaked_items_are_found_and_others_are_not(spark):
    items = [(i, f"{prose(900 + i, 25)}. {prose(950 + i, 6)}.") for i in range(40)] + [(77, None), (78, " "), (79, f"{prose(1, 150)}. {prose(2, 9)}.")]
    docs = [(i, f"{prose(i, 300)} ({items[i][1].upper()}) {prose(i + 50, 200)}") for i in range(30)]
    docs += [(100 + i, prose(2000 + i, 400)) for i in range(50)] + [(200, None), (201, ""), (202, items[42][1]), (203, items[3][1].split(".")[0])]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, DOCS).withColumn("leaks", F.lit(0)), spark.createDataFrame(items, "item_id long, text string")
    )
    pairs = {(r["doc_id"], r["item_id"]) for r in found.select("doc_id", F.inline("leaks")).collect()}
    assert pairs == {(i, i) for i in range(30)} | {(202, 79)}
    none = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], "item_id long, text string"))
    assert none.filter(F.size("leaks") > 0).isEmpty()


def test_the_number_of_indexes_changes_no_score(spark, monkeypatch):
    items = [(i, f"{prose(900 + i % 30, 25)}. {prose(950 + i, 6)}.") for i in range(60)] + [(99, "?!")]
    docs = spark.createDataFrame([(i, f"{prose(i, 90)} {items[i][1]} {prose(i + 50, 70)}") for i in range(60)], DOCS)

    def leaks() -> list[list[tuple]]:
        found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
        return [sorted(map(tuple, r["leaks"])) for r in found.orderBy("doc_id").collect()]

    once = leaks()
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 7)
    assert leaks() == once and all(once)


def test_languages_of_pure_and_mixed_texts(spark):
    letters = {"aa": "bdgklo ", "bb": "mnprsu ", "cc": "aefhtz "}
    text = lambda lang, seed, n: "".join(random.Random(seed).choices(letters[lang], k=n))
    labelled = [(text(lang, i, 400), lang) for lang in letters for i in range(20)] + [(None, "aa"), ("x", None)]
    model = language_mixture.learn(spark.createDataFrame(labelled, "text string, lang string"))
    mixed = text("aa", 90, 600) + text("cc", 91, 300)
    docs = spark.createDataFrame([(1, text("bb", 99, 80)), (2, mixed), (3, None), (4, ""), (5, "12 !?")], DOCS).withColumn("Score", F.lit("x"))
    found = {r["doc_id"]: r for r in language_mixture.identify(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["bb", "aa", "und", "und", "und"]
    assert [part["lang"] for part in found[2]["languages"]] == ["aa", "cc"] and abs(found[2]["score"] - 2 / 3) < 0.05
    assert found[1]["score"] > 0.99 and found[3]["score"] == 0
    unknown = language_mixture.learn(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language_mixture.identify(docs, unknown).collect()} == {"und"}


def test_a_language_of_copies_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_mixture, "SAMPLE_PER_LANGUAGE", 5)
    rows = [(i, "bdgklo gold bold", "aa") for i in range(300)] + [(i, f"{'mnprsu spurn'} {prose(i, 5)}", "bb") for i in range(300, 600)]
    for table in (spark.createDataFrame(rows, f"{DOCS}, lang string"), spark.createDataFrame([r[1:] for r in rows], "text string, lang string")):
        model = language_mixture.learn(table)
        assert model.mixture("bdgklo gold bold")[0][0][0] == "aa" and model.mixture(rows[-1][1])[0][0][0] == "bb"


def test_secrets_by_pattern_and_by_randomness(spark):
    samples = secrets.labelled_samples(spark.createDataFrame([(i, prose(i, 200)) for i in range(20)], DOCS))
    ratios = secrets.learn(samples)
    random_key = "q7Zt0XbV9LmKp3RwYs8NfGh2"  # made up, like all below
    rows = {
        1: ("é password = 'hunter22' ok", [("assign", 2, 22)]),
        2: ("API_KEY:abc token=abcdef", [("assign", 12, 24)]),
        3: ("AKIA" + "A1" * 8 + " AKIA123", [("access", 0, 20)]),
        4: ("x " + "0a1b" * 6, [("hex", 2, 26)]),
        5: (f"see {random_key} there", [("random", 4, 28)]),
        6: ("kalomi_nerusta_vekadopen_lofi KALOMINERUSTAVEKADOPEN", []),
        7: (None, []), 8: ("", []),
    }
    docs = spark.createDataFrame([(k, t) for k, (t, _) in rows.items()], DOCS).withColumn("secrets", F.lit(1))
    for row in secrets.find_secrets(docs, ratios).collect():
        assert [tuple(s) for s in row["secrets"]] == rows[row["doc_id"]][1], row


def test_quality_is_learned_and_held_out(spark):
    noisy = lambda i: " ".join(w + random.Random(i).choice(["###", "%%%"]) for w in prose(i, 40).split())
    rows = [(i, noisy(i) if i % 2 else prose(i, 40)) for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in quality_net.score(docs, quality_net.learn(docs, labels)).collect()}
    assert sum((found[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400)) >= 95
    assert all(0 <= s <= 1 for s in found.values()) and len(found) == 402
    assert quality_net.score(docs, quality_net.learn(docs, labels.limit(0))).select("score").distinct().count() == 1
