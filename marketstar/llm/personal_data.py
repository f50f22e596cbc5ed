"""Personal data: exact patterns, and what stands in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms are found by pattern. They are also the seeds of a bootstrap: the words
before them are lexical patterns, and pattern and instance score each other over
the whole corpus. Patterns that introduce many different known entities, and
little else, are trusted, and then reveal identifiers in forms that no pattern
knows. Those count as known from then on: they make further contexts trusted, and
are marked wherever they stand.

Texts are read once. The search keeps only spans and contexts, which is all
that the rounds of scoring join and group.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.session import shared_dir

#: In the order in which results list them.
KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Identifier-like strings in other forms: long groups of digits, and words around an at sign.
_OTHER = re.compile(r"(?<![\w+])[0-9(](?:[ ()./-]{0,2}[0-9]){6,18}(?!\w)|(?<![^\s@])[^\s@]++@[^\s@]{2,}")


@dataclass(frozen=True)
class Bootstrap:
    """When a context is trusted."""

    #: Rounds in which patterns and instances score each other.
    rounds: int = 3
    #: Fewest different known entities that a pattern must introduce.
    min_seeds: int = 5
    #: Fewest score of a pattern and of an instance, between 0 and 1.
    min_score: float = 0.7
    #: Instances without evidence that every pattern is charged with.
    prior: float = 1.0


def _is_octet(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or "0") <= 255


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, past, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        past = domain.end() if domain else at + 1
        at = text.find("@", past)
    return found


def known_entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all entities in their usual forms, by kind, then start."""
    found = [("email", *s) for s in _emails(text)]
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_octet(x) for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]


def words_before(text: str, end: int) -> list[str]:
    """The last two words on the line before ``end``, however long they are."""
    size = 80
    while True:
        piece = text[max(0, end - size) : end]
        line = piece.rpartition("\n")
        words = line[2].split()
        # A third word shows that the second is whole.
        if len(words) > 2 or line[1] or size >= end:
            return words[-2:]
        size *= 4


def occurrences(text: str) -> list[dict]:
    """All known entities and identifier-like strings, with the words before them (none at the start of a line)."""
    found = known_entities(text)
    taken = sorted((s, e) for _, s, e in found)
    if "@" in text or _DIGIT.search(text):
        k = 0
        for m in _OTHER.finditer(text):
            while k < len(taken) and taken[k][1] <= m.start():
                k += 1
            if k == len(taken) or taken[k][0] >= m.end():
                found.append((None, *m.span()))
    out = []
    for kind, start, end in found:
        words = words_before(text, start)
        out.append({"kind": kind, "start": start, "end": end, "pattern": " ".join(words).lower() or None,
                    "instance": re.sub(r"[\s().-]", "", text[start:end]).lower()})
    return out


_OCCURRENCE = "array<struct<kind: string, start: long, end: long, pattern: string, instance: string>>"


def find_occurrences() -> Callable[[Column | str], Column]:
    """A column function: text to its ``occurrences``."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("pattern", pa.string()), ("instance", pa.string())]))

    @F.arrow_udf(_OCCURRENCE)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([occurrences(t.as_py() or "") for t in texts], kind)

    return find


def score_instances(seen: DataFrame, rules: Bootstrap = Bootstrap()) -> DataFrame:
    """Unknown instances that trusted patterns introduce: ``instance``, ``kind`` and ``score``.

    ``seen`` has ``kind`` (null if unknown), ``pattern`` and ``instance``. A
    pattern's score for a kind is the mean score of the different instances it
    introduces, and an unknown instance's score is that of its best pattern.
    Instances with enough score are seeds of further patterns in the next round.
    """
    graph = seen.where("pattern is not null").groupBy("pattern", "instance").agg(F.max("kind").alias("kind")).checkpoint()
    # Only patterns with enough instances can ever be trusted, so the rounds run on those alone.
    size = graph.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= rules.min_seeds).checkpoint()
    seeds = (graph.where("kind is not null").groupBy("pattern", F.col("kind").alias("of"))
             .agg(F.count("*").alias("seeds"), F.count("*").cast("double").alias("total")).checkpoint())
    unknown = graph.where("kind is null").select("pattern", "instance").join(size.select("pattern"), "pattern").checkpoint()
    evidence = seeds
    for k in range(rules.rounds):
        if k:
            accepted = F.count_if(F.col("score") >= rules.min_score)
            found = unknown.join(scores, "instance").groupBy("pattern", "of").agg(accepted.alias("seeds"), F.sum("score").alias("total"))
            evidence = seeds.unionByName(found).groupBy("pattern", "of").agg(F.sum("seeds").alias("seeds"), F.sum("total").alias("total"))
        trust = evidence.where(F.col("seeds") >= rules.min_seeds).join(size, "pattern").select(
            "pattern", "of", (F.col("total") / (F.col("n") + rules.prior)).alias("score"))
        scores = unknown.join(trust, "pattern").groupBy("instance", "of").agg(F.max("score").alias("score")).checkpoint()
    best = scores.groupBy("instance").agg(F.max(F.struct("score", "of")).alias("best"))
    return best.where(F.col("best.score") >= rules.min_score).select("instance", F.col("best.of").alias("kind"), F.col("best.score").alias("score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Bootstrap = Bootstrap()) -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``spans``.

    Both are arrays of ``kind``, ``start`` and ``end`` (code points, end
    exclusive), by kind as in ``KINDS``, then start. ``base`` holds the entities
    in their usual forms, ``spans`` also those that contexts reveal. Null and
    empty texts have none. Rows with the same id and text share their spans.
    """
    shared_dir(docs.sparkSession)
    found = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[id_col], docs[text_col]).alias("doc"),
                        find_occurrences()(docs[text_col]).alias("seen")).checkpoint()
    each = found.select("doc", F.explode("seen").alias("s")).select("doc", "s.*")
    known = score_instances(each, rules).withColumnRenamed("kind", "of")
    order = lambda kind: F.array_position(F.array(*map(F.lit, KINDS)), kind)
    more = (each.where("kind is null").join(known, "instance")
            .groupBy("doc").agg(F.collect_set(F.struct(order(F.col("of")).alias("rank"), "start", "end", F.col("of").alias("kind"))).alias("more"))
            .checkpoint())
    ranked = lambda spans: F.transform(F.array_sort(spans), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.transform(F.filter("seen", lambda s: s["kind"].isNotNull()), lambda s: F.struct(
        order(s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    joined = found.withColumn("own", base).join(more, "doc", "left")
    return joined.select("doc_id", ranked(F.col("own")).alias("base"),
                         ranked(F.when(F.col("more").isNull(), F.col("own")).otherwise(F.concat("own", "more"))).alias("spans"))
