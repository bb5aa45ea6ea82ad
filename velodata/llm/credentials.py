"""Finding credentials in texts: known shapes, and strings whose characters look random.

Known shapes are found by pattern. Other strings are judged by the Shannon
entropy of a window sliding over them. Moving the window by one character
changes two counts, so the sum behind the entropy is updated, not recomputed.
Random hexadecimal text reaches a lower entropy than random text over all
letters and digits, hence a threshold for each character class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velodata.llm.tables import prepare_corpus, table

#: Kinds in the order used when spans start at the same character.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LENGTH = 6
# Runs are greedy, so asking for their least length in the pattern finds the same runs.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Whole runs of at least 20 characters that keys are made of.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Strings that look random but are known to be harmless: placeholders and UUIDs.
ALLOWED = r"(?i)example|sample|dummy|placeholder|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
#: Separators within addresses, paths and names, and the parts between them that are words, numbers or both, like ``python3``.
SEPARATORS = "[+/_=-]"
PLAIN_PART = "^([A-Z]?[a-z]{0,18}[0-9]{0,4}|[A-Z]{0,19}|[0-9]*)$"

WINDOW = 20
#: Least entropy of a window in bits per character, for hexadecimal strings, letters alone and all others.
HEX_BITS, LETTER_BITS, MIXED_BITS = 3.0, 3.8, 3.6
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

_SPAN = "struct<start:int,kind:int,stop:int>"


def _placed(text: Column, pattern: str, kind: str, group: int = 0, wanted=None) -> Column:
    """Spans of the matches of a pattern whose ``group`` is ``wanted``, in code points.

    Splitting at the pattern gives the lengths between the matches, and adding
    them up gives the positions.
    """
    keep = wanted or (lambda _: F.lit(True))
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda whole, part: F.struct(F.length(whole).alias("n"), keep(part).alias("keep")))
    # One gap more than matches: the last pair has no match.
    pairs = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    none = F.expr(f"cast(array() as array<{_SPAN}>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        stop = start + F.coalesce(pair["match"]["n"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"))
        spans = F.when(pair["match"]["keep"], F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _weight(count: Column) -> Column:
    """count * log2(count): the share of one character in the sum behind the entropy."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def looks_random(string: Column, window: int = WINDOW) -> Column:
    """Whether the entropy of any window of ``string`` reaches the threshold of its character class.

    The entropy of a window of w characters is log2(w) - S / w, where S sums
    count * log2(count) over its characters. Each step adds the arriving
    character to the counts, removes the leaving one and corrects S for these two.
    """
    bits = (F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS)
            .when(string.rlike("^[A-Za-z]+$"), LETTER_BITS).otherwise(MIXED_BITS))
    largest = window * (math.log2(window) - bits) + 1e-9
    codes = F.transform(F.split(string, ""), lambda c: F.call_function("instr", F.lit(_ALPHABET), c))
    leaving = F.concat(F.array_repeat(F.lit(0), window), codes)
    moves = F.zip_with(codes, F.slice(leaving, 1, F.size(codes)),
                       lambda new, old: F.struct(new.alias("new"), old.alias("old")))

    def step(state: Column, move: Column) -> Column:
        new, old, counts = move["new"], move["old"], state["counts"]
        arrived = F.get(counts, new)
        left = F.get(counts, old) + (new == old).cast("int")
        total = (state["sum"] + _weight(arrived + 1) - _weight(arrived)
                 + F.when(old > 0, _weight(left - 1) - _weight(left)).otherwise(0.0))
        moved = F.transform(counts, lambda n, i: n + (i == new).cast("int") - (i == old).cast("int"))
        return F.struct(moved.alias("counts"), total.alias("sum"), (state["at"] + 1).alias("at"),
                        (state["random"] | ((state["at"] + 1 >= window) & (total <= largest))).alias("random"))

    start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0).alias("at"), F.lit(False).alias("random"))
    return F.aggregate(moves, start, step, lambda state: state["random"])


def unusual_parts(string: Column) -> Column:
    """What is left of a string without its separators and the plain words and numbers between them."""
    return F.array_join(F.filter(F.split(string, SEPARATORS, -1), lambda part: ~part.rlike(PLAIN_PART)), "")


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add ``secret_spans``: the spans found in each text, by start and kind.

    A span is struct(start, kind, stop) in code points, ``stop`` excluded and
    ``kind`` counting in :data:`KINDS`. Spans of different kinds may overlap.
    ``allowed`` suppresses random-looking strings only, never the known shapes.
    Addresses, paths and names made of plain words are judged without these words,
    so only a random part among them makes them a secret. Null and empty texts
    have no spans, and repeated rows are judged each on their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.concat(
        _placed(text, ASSIGN, "assign", 2, lambda value: F.length(value) >= ASSIGNED_LENGTH),
        _placed(text, ACCESS, "access"),
        _placed(text, HEX, "hex"),
        _placed(text, CANDIDATE, "entropy", 0, lambda s: ~s.rlike(allowed) & looks_random(unusual_parts(s))))
    return docs.withColumn("secret_spans", F.array_sort(spans))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the known shapes, a digest of their spans, and all spans as text.

    Spans read ``kind:start:stop`` and are joined by commas. The digest covers
    the known shapes only, so it does not change with the entropy thresholds.
    """
    found = find_secrets(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    shapes = F.filter("secret_spans", lambda s: s["kind"] < KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_listed(shapes), 256).alias("base_sha256"),
                        _listed(F.col("secret_spans")).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every secret, overlapping spans as one, and keep all columns and rows.

    A null text stays null. The result has the columns of ``docs``, one called ``secret_spans`` included.
    """
    text = F.col(text_col)
    columns = docs.columns
    docs = docs.select(F.struct("*").alias("row"), text.alias(text_col))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask)))
                        .otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    redacted = F.aggregate("secret_spans", start, step,
                           lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    masked = F.when(F.size("secret_spans") > 0, redacted).otherwise(text)
    return find_secrets(docs, text_col).select(*[
        masked.alias(name) if name == text_col else F.col("row").getField(name).alias(name) for name in columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return secret_report(table(prepare_corpus(spark), data_dir, "documents"))
