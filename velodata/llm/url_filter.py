"""Blocking URLs by rules and by a cascade of Bloom filters that answers exactly, without joins.

The keys that can ever be asked are known: they are the hosts of the corpus.
Level 1 of the cascade encodes the listed hosts. Level 2 encodes the hosts
that level 1 reports although they are not listed, level 3 the listed hosts
that level 2 reports, and so on until a level has no false positive left. A
host is listed exactly if the first level that does not know it is an even one.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.llm.tables import prepare_corpus, stored, table


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

#: Labels that mark a host as a link farm.
SPAM_LABELS = ("spam", "casino", "pills", "clickbait", "warez")

BITS_PER_KEY = 10
HASHES = 5
#: Largest filter of one level that is sent to every task, in 64-bit words (8 MB).
MAX_WORDS = 1 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(fits, found).otherwise(choice)
    return choice


def _bit(key: Column, level: int, i: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(words * 64))


def _filter_words(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row holding the filter of ``keys`` as an array of 64-bit words."""
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, i, words) for i in range(HASHES)])).alias("bit"))
    filled = bits.groupBy(F.floor(F.col("bit") / 64).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("word"))
    every = keys.sparkSession.range(words).withColumnRenamed("id", "at")
    return every.join(filled, "at", "left").agg(
        F.expr("transform(array_sort(collect_list(struct(at, coalesce(word, 0L) as word))), x -> x.word)").alias("words"))


def _known(key: Column, level: int, size: int, words: Column) -> Column:
    """Whether the filter of a level reports the key."""
    found = F.lit(True)
    for i in range(HASHES):
        bit = _bit(key, level, i, size)
        word = F.get(words, F.floor(bit / 64).cast("int"))
        found = found & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
    return found


class Cascade(NamedTuple):
    """The filters level by level: the number of words of each, and a one-row table holding them."""

    sizes: tuple[int, ...]
    filters: tuple[DataFrame, ...]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.sizes) % 2 == 1)
        for level in range(len(self.sizes), 0, -1):
            known = _known(key, level, self.sizes[level - 1], self.filters[level - 1].scalar())
            answer = F.when(known, answer).otherwise(F.lit(level % 2 == 0))
        return answer


def build_cascade(everything: DataFrame, inside: DataFrame) -> Cascade:
    """Encode the keys ``inside`` so that each key of ``everything`` is answered exactly.

    Both are stored tables of distinct keys in a column ``key``.
    """
    encoded, other = inside, everything.join(inside, "key", "left_anti")
    sizes, filters = [], []
    while (n := encoded.count()) > 0:
        level, words = len(sizes) + 1, -(-n * BITS_PER_KEY // 64)
        sizes.append(words)
        filters.append(stored(_filter_words(encoded, level, words), f"url-filter-{level}"))
        wrong = stored(other.where(_known(F.col("key"), level, words, filters[-1].scalar())), f"url-wrong-{level}")
        encoded, other = wrong, encoded
    return Cascade(tuple(sizes), tuple(filters))


def groups_of_keys(listed: int, others: int, max_words: int) -> int:
    """Groups to deal the keys into, so that no filter outgrows ``max_words``.

    The second level encodes the false positives among the other keys, of which
    there are less than one in a hundred; twice that leaves room for chance.
    """
    return max(1, -(-max(listed, others // 50) * BITS_PER_KEY // (64 * max_words)))


def mark_listed(rows: DataFrame, key_col: str, listed: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Add ``listed``: whether the key of a row is among the keys of ``listed``, a table with a column ``key``.

    Keys are dealt by hash into as many groups as the largest filter allows. Each
    group has a cascade of its own, and its rows are marked in a scan of their own.
    """
    inside = stored(listed.select("key").where("key is not null").distinct(), "url-listed")
    everything = stored(rows.select(F.col(key_col).alias("key")).union(inside).where("key is not null").distinct(), "url-keys")
    n = inside.count()
    groups = groups_of_keys(n, everything.count() - n, max_words)
    if groups == 1:
        return rows.withColumn("listed", build_cascade(everything, inside).holds(F.col(key_col)))
    rows, marked = stored(rows, "url-rows"), []
    for group in range(groups):
        own = lambda key: F.pmod(F.xxhash64(key), F.lit(groups)) == group
        cascade = build_cascade(everything.where(own("key")), inside.where(own("key")))
        marked.append(rows.where(own(key_col)).withColumn("listed", cascade.holds(F.col(key_col))))
    return reduce(DataFrame.union, marked)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id",
               url_col: str = "url", max_words: int = MAX_WORDS) -> DataFrame:
    """Allow or block every page: by the longest rule that fits, else by whether its host is listed.

    ``listed`` holds hosts in a column ``key``. Returns page_id, host, path,
    rule, verdict and listed, one row per input row. A null url or one without
    ``://`` has an empty host and path, fits no rule and is allowed unless the
    empty host is listed.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    marked = mark_listed(parts, "host", listed, max_words)
    ruled = marked.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("listed"), "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "listed")


def spam_hosts(pages: DataFrame, url_col: str = "url", labels: tuple[str, ...] = SPAM_LABELS) -> DataFrame:
    """The hosts of the pages that carry a link farm's label, as column ``key``."""
    host = host_of(F.col(url_col))
    return pages.select(host.alias("key")).where(F.col("key").rlike("|".join(labels))).distinct()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    pages = table(prepare_corpus(spark), data_dir, "pages")
    return judge_urls(pages, spam_hosts(pages))
