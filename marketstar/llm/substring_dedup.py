"""Repeated passages: text that also stands elsewhere in the corpus.

A passage is a line or paragraph with enough words, a sentence with enough, or a
run of shorter sentences and lines that together have enough. A run starts at
every sentence, so that it is found wherever it stands and whatever is around it.

Each passage is normalised and hashed, digests are grouped over the whole corpus,
and the occurrence that ranks first (smallest document id, then position)
stays. All later ones are cut out of their documents, which keep a record of
what was cut at which offsets of the original text, and where it still stands.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.session import scratch_path

#: Shorter units repeat by chance or as set phrases, and are left alone.
MIN_WORDS = 20

#: Passages that make up more than this share of all are common.
COMMON = 1e-4

SEPARATORS = {"line": "\n", "paragraph": "\n\n"}


#: Where a sentence or line ends.
_END = re.compile(r"""(?<![.!?])[.!?]++["')\]]*+(?=\s)|[。！？]+|\n""")


def _sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and words of all sentences; a line break ends one too."""
    found, at = [], 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        part = text[at:end]
        if words := part.lower().split():
            found.append((at + len(part) - len(part.lstrip()), at + len(part.rstrip()), words))
        at = end
    return found


def units(text: str, separator: str, min_words: int) -> list[dict]:
    """Offsets (code points, end exclusive) and digest of the passages with enough words.

    Case and white space make no difference to a digest.
    """
    found, start = {}, 0

    def add(start: int, end: int, words: list[str]) -> None:
        digest = hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()
        found.setdefault((start, digest), end)

    for part in text.split(separator):
        words = part.lower().split()
        if len(words) >= min_words:
            add(start, start + len(part), words)
        start += len(part) + len(separator)
    sentences = _sentences(text)
    for i, (start, _, _) in enumerate(sentences):
        run: list[str] = []
        for _, end, words in sentences[i:i + min_words]:
            run += words
            if len(run) >= min_words:
                add(start, end, run)
                break
    return [{"start": start, "end": end, "digest": digest} for (start, digest), end in found.items()]


def _find(separator: str, min_words: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("digest", pa.binary())]))

    @F.arrow_udf("array<struct<start: long, end: long, digest: binary>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([units(t.as_py() or "", separator, min_words) for t in texts], kind)

    return find


def without(text: str, spans: list[dict], separator: str) -> str:
    """A text without its spans, which are in order. Lines of which nothing is left go as a whole."""
    left, at, k = [], 0, 0
    for part in text.split(separator):
        end, kept, here = at + len(part), [], at
        while k < len(spans) and spans[k]["end"] <= at:
            k += 1
        j = k
        while j < len(spans) and spans[j]["start"] < end:
            kept.append(text[here : max(here, spans[j]["start"])])
            here = max(here, min(end, spans[j]["end"]))
            j += 1
        rest = "".join(kept) + text[here:end]
        if j == k or rest.strip():
            left.append(rest)
        at = end + len(separator)
    return separator.join(left)


def _cut(separator: str):
    span = pa.struct([(name, pa.int64()) for name in ("start", "end", "kept_in", "kept_at")])
    kind = pa.struct([("text", pa.string()), ("removed", pa.list_(span))])

    @F.arrow_udf("text string, removed array<struct<start: long, end: long, kept_in: long, kept_at: long>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            text, removed, past = text.as_py(), [], -1
            for s in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])):
                if s["end"] > past:  # others lie within one that is listed
                    removed.append(s)
                    past = s["end"]
            out.append({"text": without(text, removed, separator) if removed else text, "removed": removed})
        return pa.array(out, kind)

    return cut


def _document(id_: Column, text: Column) -> Column:
    """Together with the id, tells documents apart even where ids repeat or are missing."""
    return F.xxhash64(id_, text)


def repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """The later occurrences of repeated units: document (``doc``, ``id``), offsets and ``first`` occurrence."""
    # There is a passage for nearly every sentence: as a compressed table they take a fraction of a checkpoint.
    path = scratch_path(docs.sparkSession, "passages")
    docs.select(_document(docs[id_col], docs[text_col]).alias("doc"), docs[id_col].cast("long").alias("id"),
                        F.explode(_find(SEPARATORS[unit], min_words)(docs[text_col])).alias("u")).select("doc", "id", "u.*").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc", "start")
    # All copies of a passage meet in one task, so that each is sent only once. Those of the most common passages
    # would be too many for a task: these passages are few, and their first occurrences go to the copies instead.
    key = F.xxhash64("digest")
    common = found.select(key.alias("key")).stat.freqItems(["key"], COMMON).select(F.explode("key_freqItems").alias("key"))
    first = (found.join(F.broadcast(common), key == common["key"], "left_semi").groupBy("digest").agg(F.min(rank).alias("first"))
             .checkpoint())
    # Dealt out before the window, which would add the rank to every row that is sent.
    rest = (found.join(F.broadcast(first), "digest", "left_anti").repartition("digest")
            .withColumn("first", F.min(rank).over(Window.partitionBy("digest"))))
    return found.join(F.broadcast(first), "digest").unionByName(rest).where(
        ~((F.col("first.doc") == F.col("doc")) & (F.col("first.start") == F.col("start")) & F.col("first.id").eqNullSafe(F.col("id"))))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """All rows, with passages cut out that stand earlier in the corpus.

    Returns ``row``, a struct of the unchanged columns, the ``text`` that is
    left, and ``removed``: for each passage its ``start`` and ``end`` in the
    original text, and the id (``kept_in``) and offset (``kept_at``) of the
    occurrence that stays. Passages may overlap, and one that stays may have
    lost parts that stand still earlier. A document of nothing but repeats keeps an empty
    text; a null text stays null. Rows equal in id and text are one document:
    they lose the same passages. Documents without an id rank last.
    """
    span = F.struct("start", "end", F.col("first.id").alias("kept_in"), F.col("first.start").alias("kept_at"))
    # Rows that repeat give the same spans again, so each is taken once.
    gone = (repeated_units(docs, id_col, text_col, unit, min_words).groupBy("doc", F.col("id").alias("of"))
            .agg(F.collect_set(span).alias("spans")).checkpoint())
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text_col].alias("text"),
                       _document(docs[id_col], docs[text_col]).alias("doc"), docs[id_col].cast("long").alias("id"))
    joined = rows.join(gone, (rows["doc"] == gone["doc"]) & F.col("id").eqNullSafe(F.col("of")), "left").withColumn("left", _cut(SEPARATORS[unit])(F.col("text"), F.col("spans")))
    return joined.select("row", "left.text", "left.removed")
