"""Allowing or blocking web addresses by site rules and by the words of their names.

Explicit rules decide first. Any other address is judged by a multinomial
naive Bayes model over the words in its host and path. Names are often several
words run together, so each distinct name is first split into the most likely
words (Viterbi, with unigram counts from the whole text of all pages). Addresses that
differ only in numbers are one shape and are scored once, so that a busy host
costs no more than a quiet one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.html_text import Page
from segmentkit.session import durable

# Site rules: host and path prefix, and what becomes of addresses that fit.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words that mark an address as an example of unwanted sites when the model is trained.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "cialis", "crack", "escort", "gambling", "keygen", "loan",
            "lottery", "payday", "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "tracker",
            "viagra", "warez", "xxx")
# Chances are shares of all words, so that a name is split alike whatever the number of pages. With these, an unwanted
# word of four letters or more is found beside letters that are no known word ("xyzpoker"), and one of three letters only
# beside known words ("freebet"), as many names and places end in such letters ("roads", "essex").
UNWANTED_SHARE = 2e-4  # of all words, given to each unwanted word besides its own occurrences
UNKNOWN_SHARE = 1e-5   # for any unknown word, and a tenth of it for each letter
LONGEST_WORD = 24      # letters of the longest word that a name is split into
TITLE = re.compile(r"<title[^>]*>([^<]*)", re.I)
LETTERS = re.compile(r"[^\W\d_]+")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    whole = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, whole, 1), upper, upper.lower()), F.regexp_extract(text, whole, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or a parent of it and whose path starts the address's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _most_likely_words(name: str, known: dict[tuple[int, int], float], total: float) -> list[str]:
    """Viterbi: the split of ``name`` with the greatest product of word probabilities."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = known.get((start, end - start))
            chance = log(count / total) if count else log(UNKNOWN_SHARE) - (end - start) * log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n) over titles and whole texts of ``pages`` (html), with the unwanted words' share added."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in rows:
            for at in range(0, len(whole), 500):
                found = Counter()
                for html in whole.column(0).slice(at, 500).to_pylist():
                    if html:
                        found.update(LETTERS.findall(" ".join([*TITLE.findall(html)[:1], Page(html).whole_text()]).lower()))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.float64())], ["word", "n"])

    counts = durable(pages.select("html").mapInArrow(batches, "word string, n double").groupBy("word").agg(F.sum("n").alias("n")))
    share = UNWANTED_SHARE * (counts.agg(F.sum("n")).first()[0] or 1.0)
    unwanted = pages.sparkSession.createDataFrame([(w, share) for w in UNWANTED], "word string, n double")
    return counts.union(unwanted).groupBy("word").agg(F.sum("n").alias("n"))


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct ``names`` (name), by the unigram ``counts`` (word, n)."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    spans = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    spans = spans.select("name", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at") + 1))).alias("size"))
    spans = spans.withColumn("word", F.substring("name", F.col("at"), F.col("size")))
    known = spans.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("at", "size", "n")).alias("known"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            words = [_most_likely_words(r["name"], {(k["at"] - 1, k["size"]): k["n"] for k in r["known"] or []}, total)
                     for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").select("name", "known").mapInArrow(batches, "name string, words array<string>")


def word_scores(bags: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes with add-one smoothing: each word's log odds of unwanted, and the log odds of the classes.

    ``bags`` (shape, words, unwanted) has the words and the label of each address shape.
    """
    classes = bags.agg(F.sum(F.col("unwanted").cast("long")), F.count("*")).first()
    counts = bags.select(F.explode("words").alias("word"), F.col("unwanted").cast("long").alias("bad")).groupBy("word").agg(
        F.sum("bad").alias("bad"), (F.count("*") - F.sum("bad")).alias("good"))
    bad, good, size = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0)), F.count("*")).first()
    odds = F.log((F.col("bad") + 1) / F.lit(float(bad + size or 1))) - F.log((F.col("good") + 1) / F.lit(float(good + size or 1)))
    return counts.select("word", odds.alias("odds")), log(((classes[0] or 0) + 1) / (classes[1] - (classes[0] or 0) + 1))


def judge_addresses(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url, html).

    ``score`` is the model's log odds of an unwanted site. A null url, or one
    without ``://``, has an empty host and path, fits no rule and is judged by
    the class odds alone. Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("shape", F.regexp_replace("path", "[0-9]+", "0"))
    names = F.filter(F.split(F.concat_ws("/", "host", F.lower("shape")), r"[^\p{L}]+"), lambda n: n != "")
    shapes = durable(parts.select("host", "shape").distinct().withColumn("names", names))
    split = split_names(shapes.select(F.explode("names").alias("name")).distinct(), durable(word_counts(pages)))
    words = (shapes.select("host", "shape", F.explode("names").alias("name")).join(split, "name")
             .groupBy("host", "shape").agg(F.flatten(F.collect_list("words")).alias("words")))
    bags = durable(words.withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))))
    odds, prior = word_scores(bags)
    scores = (bags.select("host", "shape", F.explode("words").alias("word")).join(odds, "word")
              .groupBy(F.col("host").alias("_host"), F.col("shape").alias("_shape")).agg(F.sum("odds").alias("odds")))
    judged = parts.join(scores, (parts["host"] == scores["_host"]) & (parts["shape"] == scores["_shape"]), "left")
    judged = judged.withColumn("score", F.lit(prior) + F.coalesce("odds", F.lit(0.0)))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("score") > 0, "block").otherwise("allow")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and why."""
    return judge_addresses(spark.read.parquet(f"{tables_root}/pages.parquet"))
