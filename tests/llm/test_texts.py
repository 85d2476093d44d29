"""Corpus operators against brute-force versions, over small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import distinct_documents, mixed_documents
from riverwatch.llm.components import components
from riverwatch.llm.decontamination import benchmark_hits
from riverwatch.llm.mixing import mix_sources, source_targets
from riverwatch.llm.near_duplicates import _frequent, near_duplicates
from riverwatch.llm.page_text import main_text, page_blocks
from riverwatch.llm.repeated_passages import remove_repeated
from riverwatch.llm.token_counts import UnigramCounter, counter_from_file, token_counts

SCHEMA = "doc_id long, text string, source string, row string, n_words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, edited copies, a passage that many share, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    found = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    for text in found[:20]:
        parts = text.split(" ")
        for _ in range(3):
            parts[rng.randrange(len(parts))] = rng.choice(words)
            found.append(" ".join(parts).upper())
    passage = " ".join(rng.choices(words, k=70))
    found += [f"{text[:90]} {passage} {text[90:150]}" for text in found[20:30]]
    return found + [None, "", " \n\t", "one", "One", "two words", "ab" * 400, "x" * 5000, found[0], found[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators also use."""
    return spark.createDataFrame([(k, t, f"s{k % 3}" if k % 7 else None, "r", "n") for k, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_find_every_link(docs, texts, size):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    out = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, size=size).collect()}
    assert out == {k: (len(sets[k]), group[k]) for k in range(len(sets))}


def test_near_copies_of_every_text_of_an_id_are_linked(spark):
    """Made-up documents: one id has four texts, each with a near copy under an id of its own."""
    texts = [" ".join(f"t{k}w{n}" for n in range(60)) for k in range(4)]
    rows = [(1, text) for text in texts] + [(2 + k, f"{text} end") for k, text in enumerate(texts)] + [(9, "alone")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {(r["doc_id"], r["component_id"]) for r in out} == {(k, 1) for k in range(1, 6)} | {(9, 9)}


@pytest.mark.parametrize("size", [2, 5])
def test_frequent_shingles_are_counted_over_all_documents(spark, size):
    """Made-up documents: 400 runs of words, half of them in just enough documents to be frequent, half in one too few."""
    rows = spark.range(45_000).selectExpr(f"""concat(case when id < 200 * 23 then concat('a', id div 23, repeat(' b', {size - 1}), ' ')
        when id < 200 * 45 then concat('c', (id - 200 * 23) div 22, repeat(' d', {size - 1}), ' ') else '' end, 'x', id) as text""")
    assert len(_frequent(rows, "text", size)[0]) == 200


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (1, None)]
    out = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert out == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 160)}, 200: 200, 201: 200}


def test_repeated_passages_go_byte_by_byte(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[k:k + 200] for b in raw for k in range(len(b) - 199))
    for row in remove_repeated(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect():
        b = raw[row["doc_id"]]
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        assert tuple(row)[1:] == (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_benchmark_words_are_found(spark, docs, texts, pass_bytes):
    items = [(1, texts[3]), (2, texts[25]), (10, "one"), (11, None), (12, " .,"), (None, texts[4]), (13, texts[-12][95:400])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words and item else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    for row in benchmark_hits(docs, bench, pass_bytes=pass_bytes).select("row.doc_id", "n_words", "n_hit", "items").collect():
        words, found, hit = word.findall(lower(texts[row["doc_id"]])), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    found |= ids
                    hit |= set(range(k, k + len(window)))
        assert tuple(row)[1:] == (len(words), len(hit), sorted(found))


def test_mix_sends_every_target_to_the_word(docs, texts):
    rows = mix_sources(docs).collect()
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r["target"]] += r["taken"]
    assert all(abs(n - target) <= 1 for target, n in taken.items())
    assert sum(taken) == pytest.approx(1.5 * sum(sizes.values()))
    assert rows == mix_sources(docs.repartition(5)).collect()


def test_the_mix_keeps_rows_without_an_id_and_rows_that_repeat_one(spark):
    rows = [(None, "no id", "a"), (None, "none here either", "a"), (7, "one text", "a"), (7, "another longer text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixed_documents(spark, docs, "").collect()
    assert sorted(r["text"] for r in out) == sorted(text for _, text, _ in rows)
    assert sum(r["mix_words"] for r in out) == 1.5 * sum(len(text.split()) for _, text, _ in rows)


def test_stages_keep_columns_named_like_their_own(spark):
    """Made-up documents, two of them near copies, with columns that the stages use themselves."""
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text, "a", 7, 8, 9, 0.5), (2, text + " end", "a", 7, 8, 9, 0.5), (3, "another text", "a", 7, 8, 9, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, id long, component_id long, mix_words long, mix_order double")
    kept = distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {rows[0], rows[2]}
    mixed = mixed_documents(spark, docs, "").collect()
    assert len(mixed) == 3 and {(r["id"], r["component_id"]) for r in mixed} == {(7, 8)} and mixed[0]["mix_words"] != 9


def test_excess_over_a_limit_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000), ("c", 0)], "source string, source_size long")
    out = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # a, b, c and null weigh 5, 2, 1 and 5; a takes 200 and null 2000 at most, so b gets the other 950.
    assert out == {"a": 200.0, "b": 950.0, "c": 0.0, None: 2000.0}


def test_tokens_agree_with_a_unigram_tokenizer(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(1)
    pieces = {"▁", "▁a", "é", *("".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60))}
    scored = [(p, float(-rng.randint(1, 4))) for p in sorted(pieces)]
    whole = [("<unk>", 0.0), *((f"<0x{k:02X}>", 0.0) for k in range(256)), *scored]
    model = tokenizers.Tokenizer(tokenizers.models.Unigram(whole, unk_id=0, byte_fallback=True))
    # The reference's unknown penalty starts from its lowest score, which is that of a piece here too.
    for row in token_counts(docs, UnigramCounter(scored)).select("row.doc_id", "n_tokens").collect():
        text = texts[row["doc_id"]]
        assert row["n_tokens"] == (len(model.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_pages_keep_their_article_or_what_is_their_own(spark):
    menu = "<div>Home About us Contact Press Jobs Legal Privacy Imprint Terms Help Sitemap .</div>"
    pages = [(k, "https://a.example/x", f"<body>{menu}<div>{'q' * k} is page {k}</div>") for k in (1, 2)] + [
        (3, None, None), (4, "x", ""), (5, "https://a.example/y", "<title>t</title><nav>menu</nav><article><header><h1>Head</h1>by me</header>"
         "<p>a &lt;b&gt;  c<script>'</p>'</script><br>d<div class='ad-box'><p>buy</div>tail<section id=comments>no</section></article>x")]
    out = {r[0]: r[1] for r in main_text(spark.createDataFrame(pages, "page_id int, url string, html string"))
           .select("row.page_id", "text").collect()}
    assert out == {1: "q is page 1", 2: "qq is page 2", 3: "", 4: "", 5: "Head\na <b> c d\ntail"}


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'><article>{}</article></div>",
    "<article class='post ad-free'>{}</article>",
    "<div class='page search'>found<article id=related>{}<div class=share>send</div></article></div>",
    "<div class=widget><main>{}</main></div>",
    "<main><article>{}<div class='related-posts'><article>other</article></div></article></main>",
    "<main>{}<section id=comments><article class=comment>me too</article></section></main>",
])
def test_names_do_not_hide_the_article(page):
    """Made-up pages whose class names, ids or parts of them also name what lies outside articles."""
    assert page_blocks(f"<body><p>around</p>{page.format('<p>The whole story</p>')}<p>end</p>") == (["The whole story"], False)


@pytest.mark.parametrize(("page", "text"), [
    ("<main><h1>Title</h1><p>Long story</p><section><article>Teaser</article></section></main>", "Title|Long story"),
    ("<main><h1>Title</h1><article><p>A long story</p></article><article>Teaser</article></main>", "Title|A long story"),
    ("<article title='The hidden valley' data-hidden data-role=menu>Story</article>", "Story"),
    ("<article><header><div><h1>Title</h1>by someone</div></header><p>Story</article>", "Title|Story"),
    ("<article>First part</article><article>Second part</article>", "First part|Second part"),
    ("<article>Story<div class=main-menu>x</div><p id=page-footer>x</p><div class='a author-comments'>x</div>"
     "<span class=google-ad>x</span> ends</article>", "Story|ends"),
    ("<nav>x</nav><div>Story <b>goes</b> on</div><footer>x</footer>", "Story goes on"),
    ("<article><p>a &lt; b<li>c<p>d", "a < b|c|d"),
])
def test_the_body_of_a_page_is_kept_whole(page, text):
    """Made-up pages."""
    assert "|".join(page_blocks(f"<body>{page}</body>")[0]) == text


def test_the_same_story_on_two_pages_stays_on_both(spark):
    """Made-up pages of one host without an article element."""
    story = " ".join(f"w{k}" for k in range(60))
    rows = [(k, "http://h/", f"<div>{story}</div>") for k in range(2)] + [(2, None, None)]
    out = main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).select("row.page_id", "text").collect()
    assert {tuple(r) for r in out} == {(0, story), (1, story), (2, "")}


def test_deeply_nested_pages_are_read_in_linear_time():
    page = "<div><i class=x>a" * 60_000
    start = time.process_time()
    assert len(page_blocks(page)[0]) == 60_000
    assert time.process_time() - start < 10


def test_empty_tables(docs, spark):
    none = docs.where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == mix_sources(none).count() == remove_repeated(none).count() == 0
    assert benchmark_hits(none, bench).count() == 0
    assert benchmark_hits(docs, bench).agg(F.sum("n_hit")).first()[0] == 0


def test_tokens_agree_with_a_byte_pair_model(spark, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    given = texts + ["the river", " The  river rises,   by 3 m. ", " ", "a\tb\n\nc", "río ▁ 河 \u2603", "the " * 50]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts(docs, counter_from_file(path)).select("row.doc_id", "n_tokens").collect()}
    assert found == {k: len(model.encode(text or "")) for k, text in enumerate(given)}
