"""Secrets, tokens, languages, benchmark passages and page text on small made-up texts.

The credentials below are invented for the tests and open nothing.
"""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestream.llm import bpe, language, leaks, page_text, secrets

TEXTS = [None, "", "token = abcdefgh, Password:'x' api_key==zzzzzzzz", "secret=secret=abcdefgh1 token: 'short' = abcdefghij",
         "é AKIAABCDEFGH12345 AKIA12 " + "0a1b" * 9 + "g", "key Zk3Q9xT7bVn2LmP4rW8sYc1D done " + "0123456789abcdef" * 60,
         "id 123e4567-e89b-12d3-a456-426614174000 at 2024-01-01T10-00-00_000 internationalisationandmore"]


def test_known_secrets_match_plain_patterns_and_random_ones_are_added(table):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = secrets.scan(table(list(enumerate(TEXTS)))).select("doc_id", secrets.joined(F.col("found"), True).alias("base"),
                                                               secrets.joined(F.col("found")).alias("all")).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        t = TEXTS[r.doc_id] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[1]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 32]
        assert r.base == ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))
        assert ("entropy" in r["all"]) == (r.doc_id == 5)


def test_random_keys_are_found_and_names_are_not(table):
    r = random.Random(8)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up keys: seeded random characters, every other one without a digit.
    keys = ["".join(r.choice(signs[:52 + 10 * (i % 2)]) for _ in range(r.randrange(20, 65))) for i in range(400)]
    names = ["internationalisationandmore", "/usr/share/fonts/truetype/Regular_12", "chapter12/section4/Figure_2021-small",
             "MAXIMUM_NUMBER_OF_RETRIES_2", "readDocumentsFromFolderAndIndex", "word/" * 5000]
    found = secrets.scan(table(list(enumerate(keys + names)))).select("doc_id", secrets.n_of(F.col("found"), "entropy").alias("n"))
    hit = {x.doc_id for x in found.collect() if x.n}
    assert len(hit & set(range(400))) >= 380 and not hit & set(range(400, 400 + len(names)))


@pytest.mark.parametrize("part", ["Zk3Q9xT7bVn2LmP4rW8sYc1D", "aaaaaaaaaaaaaaaaaaaaaaaab1", "ab12" * 8])
def test_sliding_entropy_equals_entropy_of_each_window(spark, part):
    def entropy(w):
        return -sum(w.count(c) / len(w) * np.log2(w.count(c) / len(w)) for c in set(w))
    hot = [i for i in range(len(part) - 19) if entropy(part[i:i + 20]) > 3.1]
    got = spark.range(1).select(secrets.random_part(F.lit(part), F.lit(3.1)).alias("x")).first().x
    assert (got.s, got.e) == ((hot[0], hot[-1] + 20) if hot else (-1, -1))


def test_tokens_equal_the_tokenizers_library(words):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    r = random.Random(3)
    texts = ["", " ", "it's THEY'LL ΣΑΣ", "a<|endoftext|>b <|startoftext|>", "x" * 3000, "é½² 12345 q", "a\x1cb"]
    texts += ["".join(r.choice("abcdeth inoTHE ,.'é1\n") for _ in range(200)) for _ in range(50)]
    for text, ids in zip(texts, words.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert words.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_token_columns_take_null(table, words):
    rows = {r.doc_id: r for r in bpe.tokens(table([(1, None), (2, "abc abc"), (2, "abc abc")]), words).collect()}
    assert (bytes(rows[1].ids), rows[1].decoded) == (b"", "")
    assert (bytes(rows[2].ids), rows[2].decoded) == (words.encode(["abc abc"])[0], words.decode(words.encode(["abc abc"])[0]))
    assert len(rows[2].ids) == 4 * 2
    assert bpe.tokens(table([]), words).count() == 0


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 2, 2, 3, 1]
    edges = language.automaton(text)

    def accepted(word):
        state = 0
        for c in word:
            if c not in edges[state]:
                return False
            state = edges[state][c]
        return True
    parts = {tuple(text[i:j]) for i in range(8) for j in range(i + 1, 8)}
    every = {(a, b, c)[:n] for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3) for n in (1, 2, 3)}
    assert {w for w in every if accepted(w)} == {w for w in every if w in parts}


def test_languages(spark):
    one, two = "the house and the garden are green ", "das haus und der garten sind sehr schoen "
    rows = [(i, (one if i % 2 else two) * 5, "en" if i % 2 else "de") for i in range(40)] + [(90, None, "en"), (91, "12 !?", None), (92, two * 2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(docs, lambda i: i > 30)
    got = {r.doc_id: r.g for r in docs.select("doc_id", language.guess(F.col("text"), model).alias("g")).collect()}
    assert all(got[i].lang == lang for i, t, lang in rows if t and lang) and got[92].lang == "de"
    assert tuple(got[90]) == tuple(got[91]) == ("und", 0.0)
    assert language.Languages({}).guess(["abc"]) == [("und", 0.0)]


def test_languages_in_many_scripts():
    r, texts = random.Random(6), {}
    # Made-up languages: where each script's letters begin, how many there are, and how many words its sample has.
    for name, first, letters, size in (("la", 97, 26, 4000), ("ru", 0x430, 32, 3000), ("el", 0x3B1, 17, 300), ("ka", 0x10D0, 33, 300),
                                       ("hy", 0x561, 38, 300), ("zh", 0x4E00, 2000, 3000), ("dsrt", 0x10428, 40, 300)):
        words = ["".join(chr(first + r.randrange(letters)) for _ in range(r.randrange(2, 8))) for _ in range(400)]
        texts[name] = [" ".join(r.choices(words, k=n)) for n in (size, 30, 30, 30)]
    model = language.Languages({k: t[0] for k, t in texts.items()})
    for name, (_, *new) in texts.items():
        assert [g[0] for g in model.guess(new)] == [name] * 3


def test_benchmark_passages(spark, table):
    item = "On Monday the farmer Anna packed 12 boxes with apples, then Anna sold 5 kg of them to her good neighbour for cash."
    filler = "nothing of interest happens here at all and the day goes by slowly "
    other = item.replace("Anna", "Boris").replace("12", "31").replace("5 kg", "8 lb")
    mixed = item.replace("then Anna", "then Boris")
    docs = table([(1, filler + item + " " + filler), (2, filler + other), (3, filler), (4, None), (5, filler + mixed), (6, item[:50]), (1, filler + item + " " + filler)])
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in leaks.leaked_passages(docs, bench).collect()}
    assert got == {(1, 7): False, (2, 7): True}


def test_benchmark_passages_with_other_openings_attached_units_and_one_odd_number(spark, table):
    short = "Anna has 5 apples and walks 20km to the old market by the river."
    long = "They paid 40 coins for the cart, " + " ".join(f"word{chr(97 + i)}" for i in range(26)) + " and at last 40 coins more for the horse."
    docs = table([(1, "Nothing else. Boris has 7 apples and walks 35 km to the old market by the river."), (2, "so " + short.lower()),
                  (3, long.replace("last 40", "last 41")), (4, "Boris has no apples and takes the bus to the new market by the sea.")])
    bench = spark.createDataFrame([(1, short), (2, long)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in leaks.leaked_passages(docs, bench).collect()}
    assert got == {(1, 1): True, (2, 1): False, (3, 2): True}


def test_tables_of_numbers_match_the_same_numbers_only(spark):
    # Made-up tables of numbers; the second document holds those of the benchmark.
    numbers = lambda start, n: " ".join(str(start + i) for i in range(n))
    docs = spark.createDataFrame([(1, numbers(10_000, 100_000)), (2, "see " + numbers(5, 60) + " end")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, numbers(5, 60))], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id, r.matched) for r in leaks.leaked_passages(docs, items).collect()] == [(2, 7, 1.0)]
    rows = lambda df, name: df.select(F.struct(name).alias("key"), F.col("text").cast("binary").alias("text"))
    ours, theirs = leaks.template_windows(rows(docs, "doc_id"), 5), leaks.template_windows(rows(items, "item_id"), 5)
    assert ours.join(theirs, "hash").count() == 56


def test_page_text(spark):
    menu, note = "<div>" + " ".join(f"m{i}" for i in range(12)) + "</div>", "only here"
    article = "<body><nav>Menu</nav><div class='ad'>Buy</div><article><header><h1>T &amp; x</h1></header><p>a<b>b</b>\n c<br>d<p>e<div class=comments>no</div></article><footer>f</footer>"
    rows = [(1, "http://a.org/1", article), (2, "http://a.org/2", article), (3, None, None), (4, "http://b.org/1", menu + note),
            (5, "http://b.org/2", menu + "<p>other text</p>"), (6, "http://c.org", "<script>var a='<p>'</script><p>x &lt; y")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("own"))
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract(pages).collect()}
    assert got == {i: (t, len(t)) for i, t in {1: "T & x ab c d e", 2: "T & x ab c d e", 3: "", 4: note, 5: "other text", 6: "x < y"}.items()}
    assert page_text.extract(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    menu, own = " ".join(f"m{i}" for i in range(12)), " ".join(f"w{i}" for i in range(20))
    rows = [(i, f"http://a.org/{i}", f"<div>{menu}</div><p>{own if i < 3 else 'other text'}") for i in (1, 1, 2, 3)]
    got = page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, own), (1, own), (2, own), (3, "other text")]


def test_an_article_that_other_pages_repeat_is_a_notice(spark, monkeypatch):
    # Made-up pages: each has an article of its own with a line that all have, and all but the last have a notice marked up as an article.
    line = lambda name: " ".join(f"{name}{i}" for i in range(10))
    rows = [(i, f"http://a.org/{i}", f"<article>{line(f'own{i}x')}<p>{line('all')}</article><article>{line('notice')}</article>") for i in range(9)]
    rows += [(9, "http://a.org/9", f"<article>{line('notice')}</article>"), (10, "http://b.org", rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    want = {i: f"{line(f'own{i}x')} {line('all')}" for i in range(9)} | {9: line("notice"), 10: f"{line('own0x')} {line('all')} {line('notice')}"}
    for most in (1024, 4):
        monkeypatch.setattr(page_text, "PAGES", most)
        assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == want


def test_a_host_in_parts_gives_the_same_text(spark, monkeypatch):
    line = lambda name: " ".join(f"{name}{i}" for i in range(10))
    rows = [(i, f"http://a.org/{i}", f"<div>{line(f'pair{i // 2}x')}</div><div>{line('all')}</div><p>{line(f'own{i}x')}") for i in range(40)]
    rows += [(40, "http://b.org", f"<p>{line('all')}"), (41, "http://a.org/41", "<article>Article</article>" + line("own3x"))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    want = {i: "" if i == 3 else line(f"own{i}x") for i in range(40)} | {40: line("all"), 41: "Article"}
    for most in (1024, 4):
        monkeypatch.setattr(page_text, "PAGES", most)
        assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == want


@pytest.mark.parametrize("start", ["</head><body>", "<body>", ""])
def test_a_head_ends_without_its_end_tag(start):
    page = f"<html><head><title>Title</title><link id='menu-css' rel=stylesheet><style>p {{}}</style>{start}<p>Some text<img class=ad> and more"
    assert page_text.runs(page) == [(page_text.OPEN, "Some text and more")]


@pytest.mark.parametrize("page, text", [
    ("<div class='layout has-sidebar'><article>Real text", "Real text"),
    ("<div class='no-ads'><main>Real text</main></div>", "Real text"),
    ("<div class='layout sidebar-left'><div>Beside</div><article>Real text<div class=related><article>Teaser", "Real text"),
    ("<form id=page><main>Real text<form>Your name</form></main></form>", "Real text"),
    ("<article><p class=ad>Buy<p>Real text", "Real text"),
    ("<article><ul><li class=ad>Buy<li>Real<ul><li>text</ul></ul>", "Real text"),
    ("<article><table><tr><td class=ad>Buy<td>Real<tr><td>text</table>", "Real text"),
    ("<article><div data-id='comment-1'><p>Real text", "Real text"),
    ("<article>Real text<article class='comment'>reader</article><article id=comment-7>reader", "Real text"),
    ("<article class='post comments-open'>Real text<div class=comment-list><article>reader", "Real text"),
    ("<article>Re<!-- x -->al<!--> text<script>'</p>'</script>", "Real text"),
    ("<article><p title=\"5\" screen\">Real text</p>", "Real text"),
    ("<article><p title='a > b' data-x=class=ad>Real text</p>", "Real text"),
    ("<article>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> be", "Let x=1 be"),
    ("<article>Real<span class=ad>Buy <span>now</span> or never</span> text</div></p></article>Other", "Real text"),
    ("<article>1 < 2 &amp; 3</ >", "1 < 2 & 3"),
])
def test_articles_in_ordinary_markup(spark, page, text):
    got = page_text.extract(spark.createDataFrame([(1, "http://a.org", page)], "page_id bigint, url string, html string"))
    assert [tuple(r) for r in got.collect()] == [(1, "http://a.org", text, len(text))]


@pytest.mark.parametrize("part", ["<a ", "<a href='", "<!--", "<title>", "<p>", "<div><p><span class=ad>", "</div>", "<li>x", "<td><p>", "<", "a=\" "])
def test_time_grows_with_the_length_of_a_page_only(part):
    start = time.perf_counter()
    page_text.runs("<article>Text " + part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 20


def test_shared_runs_match_brute_force():
    r = np.random.default_rng(2)
    words, page = r.integers(0, 2, 400), np.repeat(np.arange(10), 40)
    words[39::40] = -1
    runs = {}
    for i in range(393):
        if (words[i:i + 8] >= 0).all():
            runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    want = np.zeros(400, bool)
    for at in runs.values():
        if len({page[i] for i in at}) > 1:
            for i in at:
                want[i:i + 8] = True
    assert (page_text.shared_runs(words, page) == want).all()
