"""Packing, vocabulary alignment and phrases against plain Python versions of their rules, on small made-up texts."""

import os
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from lodestream.llm import alignment, packing, phrases
from lodestream.llm.byte_tokens import ByteTokens

ODD = [None, "", " ", "a", "a  b\n c\t d ", "\n x", "it's 12345 <|endoftext|> twice<|endoftext|>", "café 你好 　 ​\x1c z\x00",
       "under▁bar", " lead", "x" * 5000, "word " * 3000, " " * 60_000 + "end", "\r\n) {\r\n", "\U0001f600 é"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def made_up(seed, n):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randrange(1, 9))) for _ in range(60)]
    return [" ".join(r.choice(words) + r.choice(["", "", ",", ".", " ", "\n"]) for _ in range(int(r.paretovariate(.7)) % 3000)) for _ in range(n)]


def library_ids(folder, specials, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = not specials
    return [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("specials", [True, False])
def test_byte_tokens_equal_the_tokenizers_library(folder, specials):
    tokens, texts = ByteTokens(os.path.join(folder, "byte_bpe_50k.json"), specials), [t or "" for t in ODD]
    assert [tokens.encode(t).tolist() for t in texts] == library_ids(folder, specials, texts)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_takes_the_tightest_open_window(seed):
    r = random.Random(seed)
    lengths = sorted((r.randrange(1, 65) for _ in range(300)), reverse=True)
    rooms = []
    for length in lengths:
        fits = [room for room in rooms if room >= length]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - length)
        else:
            rooms.append(64 - length)
    got = packing.best_fit(lengths, 64)
    assert sorted(64 - sum(lengths[i] for i in w) for w in got) == sorted(rooms)
    assert sorted(i for w in got for i in w) == list(range(300))


@pytest.mark.parametrize("pool", [1500, packing.POOL])
def test_packed_pieces_hold_every_token_once_without_padding(table, folder, pool):
    texts = ODD + made_up(1, 150) + ["same text"] * 9
    rows = packing.pack(table(list(enumerate(texts))), ByteTokens(os.path.join(folder, "byte_bpe_50k.json")), window=256, pool=pool).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, ids in enumerate(library_ids(folder, True, [t or "" for t in texts])):
        pieces = sorted(documents[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*ids, 1]
        at = 0
        for r in pieces:
            assert (r.start, r.doc_tokens, len(r.ids)) == (at, len(ids) + 1, 4 * r.length) and r.length > 0
            at += r.length
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 256 or at < 256 and at & (at - 1) == 0


def test_packing_and_alignment_of_no_documents(table, folder):
    tokens = ByteTokens(os.path.join(folder, "byte_bpe_50k.json"))
    assert packing.pack(table([]), tokens).count() == 0
    assert alignment.align(table([]), aligner(folder)).count() == 0


def aligner(folder):
    from sentencepiece import SentencePieceProcessor
    return alignment.Aligner(ByteTokens(os.path.join(folder, "byte_bpe_50k.json"), specials=False),
                             SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model")))


@pytest.mark.parametrize("sent", [alignment.SENT, 40])
def test_alignment_equals_token_by_token_comparison(table, folder, sent):
    both, texts = aligner(folder), ODD + made_up(2, 40) + ["same text"] * 9
    expected, links = [], []
    for text, a in zip(texts, library_ids(folder, False, [" " + (t or "") for t in texts])):
        b = both.second.encode(text or "")
        a_bytes, b_bytes = [both.first.bytes[i] for i in a], [both.b_bytes[i] for i in b]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = (np.cumsum([0, *map(len, x)]).tolist() for x in (a_bytes, b_bytes))
        cuts = sorted({*a_ends} & {*b_ends})
        inside = lambda ids, ends, s, e: ",".join(map(str, ids[bisect_left(ends, s):bisect_left(ends, e)]))
        shown = ";".join(f"{inside(a, a_ends, s, e)}|{inside(b, b_ends, s, e)}" for s, e in zip(cuts, cuts[1:]))
        own, j = [], 0
        for i, x in enumerate(a):
            while j and b_ends[j] > a_ends[i]:
                j -= 1
            while j < len(b) and b_ends[j] < a_ends[i + 1]:
                if b_ends[j + 1] > a_ends[i]:
                    own.append((x, b[j]))
                j += 1
        links.append(own)
        expected.append((len(a), len(b), len(cuts) - 1, len(own), shown))
    count, best = Counter(p for own in links for p in own), Counter()
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    rows = {r.doc_id: r for r in alignment.align(table(list(enumerate(texts))), both, sent=sent).collect()}
    assert len(rows) == len(texts)
    for i, (own, (n_a, n_b, n_groups, n_links, shown)) in enumerate(zip(links, expected)):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, n_links, shown), texts[i]
        assert (r.n_best, r.count_sum) == (sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own))


def plain_collocations(rows, support, most, covered):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = [x for x in re.split("[ \t]+", piece) if x]
            words[lang] += len(w)
            counts.update((lang, *w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    out = defaultdict(list)
    candidates = {p: n for p, n in counts.items() if len(p) > 2 and n >= support}
    for (lang, *w), a in candidates.items():
        if len(w) == 2 and any(c[0] == lang and (c[1:3] == tuple(w) or c[2:4] == tuple(w)) and 100 * n >= covered * a
                               for c, n in candidates.items() if len(c) == 4):
            continue
        cuts = [(counts[(lang, *w[:k])], counts[(lang, *w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min((int(Fraction(10**6 * a * a, l * r)), k, l, r) for k, (l, r) in enumerate(cuts))
        out[lang].append((-score, -a, " ".join(w).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for lang, found in out.items()
            for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])}


@pytest.mark.parametrize("support, most, known", [(10, 2000, 10**6), (3, 25, 10**6), (4, 2000, 12)])
def test_collocations_equal_counting_every_phrase(spark, support, most, known):
    r = random.Random(support)
    rows = [(r.choice(["en", "de", None]), t) for t in made_up(3, 120) + ODD + ["New York, new york. Café du Nord", "hot phrase here"] * 12]
    docs = spark.createDataFrame([(*x, "own") for x in rows], "lang string, text string, phrase string").repartition(6)
    got = phrases.collocations(docs, support, most, most_known=known)
    assert {tuple(x) for x in got.collect()} == plain_collocations(rows, support, most, 50)


def test_collocations_of_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
