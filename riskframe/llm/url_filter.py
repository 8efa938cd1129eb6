"""URL filter: rules for hosts and paths, and a classifier for all other URLs.

Names such as ``cheappills`` hide their words. Every distinct run of letters in
a host or path is therefore cut into the most likely words: each word counts as
often as it occurs in a corpus, unknown words get less likely with every letter,
and a Viterbi search finds the best cut. A multinomial naive Bayes model then
scores the words of a URL. It learns from the URLs themselves: those that hold
one of the unwanted words are its examples to block, all others to allow, so it
also learns which other words such URLs use.

Rules come first. A rule is a host and the beginning of a path; it covers the
host's subdomains, and the longest fitting rule decides.

Defined cases: a missing URL, or one without ``://``, has an empty host and path
and is allowed unless most URLs are blocked. Names of more than ``LONGEST_NAME``
letters stay whole. Repeated rows are judged alike. An empty table gives no
rows. Other columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.work import written

#: Words of URLs that corpora leave out: gambling, pills, adult content, advertising, spam and stolen copies.
UNWANTED = (
    "ad ads adserver adult affiliate bet bets betting bingo bonus casino cialis clickbait crack escort gambling jackpot keygen "
    "nude pharmacy pills poker porn roulette sex slots spam sportsbook torrent tracker viagra warez webcam xxx"
).split()
#: The longest name that is cut into words (that of a host's part) and the longest word.
LONGEST_NAME, LONGEST_WORD = 63, 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next slash, question mark or hash, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule (host and path in one string, as in ``org/``) that covers the URL."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        name, slash, beginning = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + beginning)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def best_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words that make up a name; of equally likely cuts the one with the longest last word."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            n = counts.get(word)
            likely = math.log(n / total) if n else -math.log(total) - math.log(10) * len(word)
            options.append((best[start][0] + likely, -start))
        score, start = max(options)
        best.append((score, -start))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def name_words(names: DataFrame, corpus: DataFrame) -> DataFrame:
    """The words of every distinct ``name``: columns name and words.

    ``corpus`` has word and n. Only the counts of words that a name contains
    travel to it, so no task needs the whole vocabulary.
    """
    listed = corpus.sparkSession.createDataFrame([(w, 1) for w in UNWANTED], "word string, n long")
    counts = written(corpus.unionByName(listed).groupBy("word").agg(F.sum("n").alias("n")), "url-vocabulary")
    total = max(1, counts.agg(F.sum("n")).first()[0])
    short = names.filter(F.length("name") <= LONGEST_NAME)
    ends = short.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    inside = ends.select("name", F.explode(F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)),
                                                       lambda size: F.substring(F.col("name"), F.col("start"), size))).alias("word")).distinct()
    known = inside.join(counts, "word").groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("n"))

    @F.pandas_udf("array<string>")
    def cut(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for name, word, n in parts:
            yield pd.Series([[a] if len(a) > LONGEST_NAME else best_words(a, dict(zip(w, c, strict=True)) if w is not None else {}, total)
                             for a, w, c in zip(name, word, n, strict=True)], dtype=object)

    return names.join(known, "name", "left").select("name", cut("name", "known", "n").alias("words"))


def judge_urls(pages: DataFrame, corpus: DataFrame, rules: Sequence[tuple[str, str]], url_column: str = "url") -> DataFrame:
    """All columns of ``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    ``corpus`` has word and n, the words that names are made of; ``rules`` holds
    (rule, verdict).
    """
    url = F.col(url_column)
    judged = pages.withColumn("host", host_of(url)).withColumn("path", path_of(url))
    judged = judged.withColumn("rule", rule_for(rules, F.col("host"), F.col("path")))
    names = F.array_sort(F.regexp_extract_all(F.translate(F.concat_ws("/", host_of(url), path_of(url)), _UPPER, _LOWER), F.lit("([a-z]+)"), F.lit(1)))

    # URLs of a site mostly hold the same names, so each list of names is judged once.
    kinds = written(pages.select(names.alias("names")).groupBy("names").agg(F.count("*").alias("urls")), "url-kinds")
    each = kinds.select("names", "urls", F.explode("names").alias("name"))
    cut = written(name_words(each.select("name").distinct(), corpus), "url-words")
    unwanted = F.arrays_overlap("words", F.array(*[F.lit(w) for w in UNWANTED]))
    marked = each.join(cut, "name").withColumn("unwanted", unwanted)
    bad = marked.groupBy("names").agg(F.max("unwanted").alias("bad"))
    words = written(marked.join(bad, "names").select("names", "urls", "bad", F.explode("words").alias("word")), "url-kind-words")

    seen = words.groupBy("word").agg(*[F.sum(F.when(F.col("bad") == b, F.col("urls")).otherwise(0)).alias(c) for b, c in ((True, "blocked"), (False, "allowed"))])
    seen = written(seen, "url-word-counts")
    size, blocked, allowed = seen.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0)), F.coalesce(F.sum("allowed"), F.lit(0))).first()
    weights = seen.select("word", (F.log((F.col("blocked") + 1) / (blocked + size)) - F.log((F.col("allowed") + 1) / (allowed + size))).alias("weight"))
    sums = words.join(weights, "word").groupBy("names", "bad").agg(F.sum("weight").alias("weight"))
    all_kinds = kinds.join(sums, "names", "left")
    n_bad, n_all = all_kinds.agg(F.coalesce(F.sum(F.when(F.col("bad"), F.col("urls"))), F.lit(0)), F.coalesce(F.sum("urls"), F.lit(0))).first()
    prior = math.log((n_bad + 1) / (n_all - n_bad + 1))
    verdicts = written(all_kinds.select("names", F.when(F.coalesce("weight", F.lit(0.0)) + prior > 0, "block").otherwise("allow").alias("method")), "url-verdicts")

    ruled = F.create_map(*[F.lit(v) for rule in rules for v in rule]) if rules else None
    decided = F.coalesce(F.try_element_at(ruled, F.col("rule")), F.col("method")) if rules else F.col("method")
    return judged.withColumn("names", names).join(verdicts, "names").withColumn("verdict", decided).drop("names", "method")
