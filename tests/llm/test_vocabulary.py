"""Spelling variants, phrases and URL verdicts on small tables against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from riskframe.llm import phrases, spelling, url_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n long, word string, phrase string"


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: few letters, so that many words are near each other, with odd rows between them."""
    draw = random.Random(5)
    words = ["".join(draw.choice("enité") for _ in range(draw.randint(2, 7))) for _ in range(150)]
    texts = [" ".join(draw.choice(words[: draw.choice((5, 150))]) + draw.choice(("", "", "", ".", "\n", "\t", "  ")) for _ in range(80)) for _ in range(60)]
    texts += [None, "", " ", "É" * 300 + " " + "É" * 299, " ".join(["É" * 300] * 6 + ["É" * 299] * 40), "BIG Word\x85word ", texts[0]]
    texts.append(" ".join(["kolben"] * 40 + ["kolbens"] * 12 + ["kolbensu"] * 4))
    return [(i, t, [None, "a", "b", ""][i % 4], 1, "w", "p") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def edits(a, b):
    """Whether the two words differ by exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(docs, rows):
    counts = Counter(w for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", (r[1] or "").translate(LOWER)) if len(w) >= 4)
    n = {w: c for w, c in counts.items() if c >= 3}
    near = {w: [v for v in n if edits(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(((-n[v], v) for v in near[w]), default=(0, None))
        form[w] = best[1] if -best[0] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    got = spelling.spelling_variants(spelling.word_counts(docs, least_letters=4), least_n=3, times=2)
    assert {tuple(r) for r in got.collect()} == want
    assert any(root(w) != form[w] for w in n if form[w]) and any(len(w) > spelling.WIDTH and near[w] for w in n)
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_collocations_equal_brute_force(docs, rows):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                found[lang].update(zip(*[words[i:] for i in range(size)], strict=False))
    want = []
    for lang, f in found.items():
        ranked = []
        for p, a in f.items():
            around = [q for q in f if len(q) > len(p) and f[q] >= 8 and 100 * f[q] >= 90 * a and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and a >= 8 and not around:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:20], 1)]
    got = phrases.collocations(docs, longest=4, least=8, top=20, percent=90)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert any(" " in p[2].strip() and p[2].count(" ") > 1 for p in want)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrase_trie_bursts_and_spills_without_losing_counts():
    draw = random.Random(1)
    added = [bytes(draw.choice((0, 1)) if i % 4 else draw.randrange(12) for i in range(4 * draw.randint(2, 4))) for _ in range(60_000)]
    trie, out = phrases.PhraseTrie(), Counter()
    for at in range(0, len(added), 10_000):
        trie.add(added[at : at + 10_000], itertools.repeat(1))
        for phrase, n in trie.spill(keep=3_000):
            out[phrase] += n
        assert trie.size <= 3_000
    assert any(type(held) is phrases._Node for held in trie.root.values()) or len(out) > phrases.CONTAINER
    for phrase, n in trie.spill(keep=0):
        out[phrase] += n
    assert out == Counter(added)


RULES = (("org/", "allow"), ("shop.org/a", "block"), ("net/x/", "block"))


@pytest.fixture(scope="module")
def judged(spark):
    """Made up for the test: hosts of known words, some of them unwanted."""
    corpus = spark.createDataFrame([(w, n) for w, n in zip("green garden tea house news cheap the at".split(), (50, 60, 40, 80, 90, 5, 900, 500), strict=True)], "word string, n long")
    urls = [f"https://{h}.net/{i}" for i in range(8) for h in ("greengarden", "www.teahouse", "housenews", "gardentea")]
    urls += [f"http://{h}.net/p{i}.html?x=1" for i in range(3) for h in ("cheappills", "casinobonus", "betjackpot")]
    urls += ["http://cheapbonus.net/", "HTTP://News.ORG/A#b", "http://shop.org/abc", "http://my.shop.org", "http://webshop.org/a", "http://a.net/x/y?/x/",
             None, "", "no scheme", "http://" + "q" * 5000 + "/x", "x://h\ni/p\nq?r"]
    pages = spark.createDataFrame([(i, u, "n", "w") for i, u in enumerate(urls)], "page_id long, url string, name string, words string")
    found = url_filter.judge_urls(pages, corpus, RULES)
    assert found.columns == [*pages.columns, "host", "path", "rule", "verdict"]
    assert url_filter.judge_urls(pages.limit(0), corpus, RULES).count() == 0
    return {r["url"]: r for r in found.collect()}, len(urls)


def test_urls_are_taken_apart_and_ruled(judged):
    found, n = judged
    assert len(found) == n
    parts = {u: (r["host"], r["path"], r["rule"], r["verdict"]) for u, r in found.items()}
    assert parts["HTTP://News.ORG/A#b"] == ("news.org", "/A", "org/", "allow")
    assert parts["http://shop.org/abc"] == ("shop.org", "/abc", "shop.org/a", "block")
    assert parts["http://my.shop.org"][:3] == ("my.shop.org", "", None)
    assert parts["http://webshop.org/a"][2:] == ("org/", "allow")
    assert parts["http://a.net/x/y?/x/"][1:] == ("/x/y", "net/x/", "block")
    assert parts["x://h\ni/p\nq?r"][:2] == ("h\ni", "/p\nq")
    assert parts[None] == parts[""] == parts["no scheme"] == ("", "", None, "allow")


def test_unruled_urls_are_judged_by_their_words(judged):
    found, _ = judged
    verdicts = {r["host"]: r["verdict"] for r in found.values() if r["rule"] is None}
    assert {verdicts[h + ".net"] for h in ("greengarden", "www.teahouse", "housenews", "gardentea")} == {"allow"}
    assert {verdicts[h + ".net"] for h in ("cheappills", "casinobonus", "betjackpot", "cheapbonus")} == {"block"}


def test_names_are_cut_into_the_most_likely_words():
    counts = {"the": 900, "rapist": 1, "therapist": 40, "tea": 40, "house": 80, "ho": 2, "use": 30}
    assert url_filter.best_words("therapist", counts, 1100) == ["therapist"]
    assert url_filter.best_words("teahouse", counts, 1100) == ["tea", "house"]
    assert url_filter.best_words("zzq", counts, 1100) == ["zzq"]
