"""Search, quality rules and manifest against plain versions, over small made-up texts with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverwatch.llm import manifest as merkle
from riverwatch.llm.lexical_search import build_index, search
from riverwatch.llm.quality_rules import RULES, apply_rules, text_statistics

SCHEMA = "doc_id long, text string, lang string, row string, n_words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, repeated phrases and lines, copies, and odd rows."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeé#", k=rng.randint(1, 6))) for _ in range(150)]
    found = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(70)]
    found += [f"{t[:80]}\n{t[:80]}\n \n{t} {t[10:90]}\t{t}" for t in found[:20]]
    return found + [None, "", " \n\t", "one", "One one ONE", "la " * 40, "A\rB\x0bc\x1cd e", "x" * 5000, found[0], found[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators also use."""
    return spark.createDataFrame([(k, t, f"l{k % 3}" if k % 7 else None, "r", "n") for k, t in enumerate(texts)], SCHEMA)


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("stratum_rows", [1024, 2])
def test_search_ranks_like_scoring_every_document(spark, docs, texts, stratum_rows):
    items = [(1, texts[3]), (2, texts[40]), (3, "one"), (4, None), (5, " .,"), (6, "nowhere else"), (None, texts[5]), (7, "b é"), (7, "c")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    own = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, own)), sum(sum(c.values()) for c in own)
    df = Counter(t for c in own for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    expected = set()
    for item, wanted in asked.items():
        scores = []
        for doc, c in enumerate(own):
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc))
        expected |= {(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:10], 1)}
    out = search(build_index(docs, stratum_rows=stratum_rows), bench).collect()
    assert len(out) == len(expected) and {tuple(r) for r in out} == expected


def test_search_without_documents_items_or_ids(spark, docs):
    bench = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(build_index(docs.where("false")), bench).count() == 0
    assert search(build_index(docs), bench.where("false")).count() == 0
    assert search(build_index(docs.withColumn("doc_id", F.lit(None).cast("long"))), bench).count() == 0


def test_text_statistics_count_like_plain_python(docs, texts):
    space = r"\x20\x09-\x0D"
    for row in text_statistics(docs).drop("text").withColumn("row", F.col("row.doc_id")).collect():
        text = texts[row["row"]] or ""
        words = re.findall(f"[^{space}]+", text)
        lines = [x for x in text.split("\n") if re.search(f"[^{space}]", x)]
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(runs)
        covered = {j for k, run in enumerate(runs) if seen[run] > 1 for j in range(k, k + 8)}
        assert tuple(row)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(covered))


def test_rules_reject_junk_in_any_order(spark):
    """Made-up documents: two of plain prose and one that breaks each rule."""
    prose = "The river rose slowly during the night and fell again before the morning came to the valley below the hills"
    kinds = {"prose": prose, "long": prose * 50, "symbols": prose.replace(" ", " $$ "), "shouting": prose.upper(),
             "few letters": " ".join(str(k * 977) for k in range(40)), "word length": "x y z " * 9, "repeated lines": "a line\n" * 30}
    rows = spark.createDataFrame(list(kinds.items()), "kind string, text string")
    for rules in (RULES, RULES[::-1]):
        assert {r[0] for r in apply_rules(rows, rules).where("kept").select("row.kind").collect()} == {"prose", "long"}
    assert apply_rules(rows, unless="n_words > 0").where("kept").count() == 0
    assert apply_rules(rows.where("false")).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def beside(levels, k):
    found = []
    for nodes in levels[:-1]:
        found += nodes[k ^ 1:(k ^ 1) + 1]
        k //= 2
    return found


@pytest.mark.parametrize("segment_levels", [8, 2])
def test_proofs_equal_those_of_a_plain_tree(spark, docs, texts, monkeypatch, segment_levels):
    monkeypatch.setattr(merkle, "SEGMENT_LEVELS", segment_levels)
    monkeypatch.setattr(merkle, "_SEGMENT", 2**segment_levels)
    rows = docs.select("doc_id", "lang", merkle.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    manifest = merkle.build_manifest(rows, "leaf", "lang", ["doc_id"])
    groups = {}
    for k, text in enumerate(texts):
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (k, text)))
        groups.setdefault(f"l{k % 3}" if k % 7 else "", []).append((k, leaf))
    trees = [tree([leaf for _, leaf in groups[g]]) for g in sorted(groups)]
    top = tree([t[-1][0] for t in trees])
    expected = {doc: (leaf, t[-1][0], top[-1][0], beside(t, k) + beside(top, nr)) for nr, (g, t) in enumerate(
        zip(sorted(groups), trees, strict=True)) for k, (doc, leaf) in enumerate(groups[g])}
    # Made-up tampering: every fifth document claims another digest.
    claims = manifest.leaves.withColumn("claimed", F.when(F.col("row.doc_id") % 5 == 0, F.sha2("digest", 256)).otherwise(F.col("digest")))
    out = {r["doc_id"]: r for r in merkle.prove(manifest, claims, "claimed").select("row.doc_id", "*").collect()}
    assert {k: (r["digest"], r["subroot"], r["root"], r["proof"]) for k, r in out.items()} == expected
    assert {k for k, r in out.items() if not r["verified"]} == set(range(0, len(texts), 5))
    some = merkle.prove(manifest, manifest.leaves.where("row.doc_id in (3, 50)")).select("row.doc_id", "verified").collect()
    assert {tuple(r) for r in some} == {(3, True), (50, True)}


def test_manifest_of_repeated_rows_one_row_and_none(spark):
    rows = spark.createDataFrame([(None, None, "x")] * 3 + [(1, "a", "y")], "doc_id long, lang string, leaf string")
    manifest = merkle.build_manifest(rows, "leaf", "lang", ["doc_id"])
    assert manifest.root == digest(digest(digest("x", "x"), digest("x")), "y")
    assert merkle.prove(manifest, manifest.leaves).where("verified").count() == 4
    assert merkle.build_manifest(rows.where("lang = 'a'"), "leaf", "lang", ["doc_id"]).root == "y"
    none = merkle.build_manifest(rows.where("false"), "leaf", "lang", ["doc_id"])
    assert none.root is None and merkle.prove(none, none.leaves).count() == 0
