"""Line-first quality rules.

Every line of a document is judged on its own: lines of symbols or shouted
punctuation, navigation bars and boilerplate notices are removed. What decides
about the document is how much of its text those lines held. A document also
fails when it is very short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.words import chunks, find_words, mix, window_hashes, word_hashes

#: Notices that sites and licences put on many pages, in lower case.
BOILERPLATE = (
    "all rights reserved", "is licensed under", "licensed under the", "licensed under cc", "released under the", "accept cookies", "uses cookies", "enable javascript",
    "subscribe to our newsletter", "sign up for our newsletter", "log in to comment", "share this article",
)
#: Words that notices share with ordinary sentences. They count where they are half of a line or more.
NOTICE_WORDS = ("terms of use", "terms of service", "privacy policy", "cookie policy", "click here to")


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the verdict on the document."""

    #: Punctuation rule: most characters other than letters, digits and spaces, as a share of the line.
    max_punctuation: float = 0.15
    #: Navigation rule: separators (``|``, ``»``, ``›``, ``•``) between short items, per word.
    max_separators: float = 0.2
    #: Boilerplate rule: a notice makes up the line if the line has no more words than this.
    notice_words: int = 25
    #: Repetition rule: fewest different words, as a share of the words of a line of 20 words or more.
    min_variety: float = 0.2
    #: Share of the text's characters that the failed lines may hold before the document is rejected.
    max_lost: float = 0.3
    #: Base rule: fewest words of a document, and most percent of its words in repeated three-word windows.
    min_words: int = 50
    max_repeated_percent: int = 50


_COPYRIGHT = re.compile(r"\s*(?:©|\(c\)\s|copyright\s+(?:©|\(c\)|[0-9]{4}))")
_SEPARATOR = re.compile(r"[|»›•]")
# ASCII punctuation other than quotes and commas, of which dialogue is full, and the characters counted as symbols.
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in "\"'," for b in range(256)])
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

_RESULT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_()), ("n_failed_lines", pa.int64()), ("lost", pa.float64()), ("text", pa.string()),
])
RESULT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_failed_lines long, lost double, text string"
)


def line_fails(line: str, marks: int, rules: LineRules) -> bool:
    """Whether a line with at least one word is symbols, navigation, boilerplate or one word over and over.

    ``marks`` is the number of its ASCII punctuation characters.
    """
    if marks > rules.max_punctuation * len(line) and len(line) >= 20:
        return True
    words = line.split()
    if len(words) <= rules.notice_words:
        lower = line.lower()
        if any(notice in lower for notice in BOILERPLATE) or _COPYRIGHT.match(lower):
            return True
        known = [notice for notice in NOTICE_WORDS if notice in lower]
        if 2 * sum(len(notice.split()) for notice in known) >= len(words):
            return True
    if len(words) >= 4 and marks and len(_SEPARATOR.findall(line)) > rules.max_separators * len(words):
        return True
    return len(words) >= 20 and len(set(words)) < rules.min_variety * len(words)


def _between(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many flags are set in each span."""
    upto = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return upto[end] - upto[start]


def _counts(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Word and symbol counts of each text, and the punctuation of each line, over the whole batch at once."""
    words = find_words(texts)
    n = len(texts)
    by_text = lambda values: np.bincount(words.row, weights=values, minlength=n).astype(np.int64)
    window, first = window_hashes(word_hashes(words), words.row, 3)
    repeated = np.zeros(len(words.row), bool)
    if len(window):
        window = window ^ mix(words.row[first].astype(np.uint64))  # windows of different texts differ
        order = np.argsort(window)
        same = window[order[1:]] == window[order[:-1]]
        again = first[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
        for k in range(3):
            repeated[again + k] = True
    # A line ends at each line feed and at the end of each text.
    breaks = np.flatnonzero(words.data == 10)
    end = np.sort(np.concatenate((breaks, words.text_start[1:])), kind="stable")
    marks = np.concatenate(([0], np.cumsum(_MARK[words.data], dtype=np.int64)))[end]
    return {
        "n_words": words.count, "word_chars": by_text(_between((words.data & 0xC0) != 0x80, words.start, words.end)),
        "n_symbols": _between(_SYMBOL[words.data], words.text_start[:-1], words.text_start[1:]),
        "n_repeat_words": by_text(repeated),
    }, np.diff(marks, prepend=0)


def judge(texts: pa.Array, rules: LineRules) -> pa.Array:
    """Counts, verdict and cleaned text of each text, as a struct array."""
    out, marks = _counts(texts)
    marks = iter(marks.tolist())
    duplicates, failed, lost, cleaned = [], [], [], []
    for text in texts.to_pylist():
        seen, kept, dropped, copies, bad = set(), [], 0, 0, 0
        for line in text.split("\n"):
            marked = next(marks)
            if not line.strip(" \t\v\f\r"):
                kept.append(line)
                continue
            copies += line in seen
            seen.add(line)
            if line_fails(line, marked, rules):
                bad, dropped = bad + 1, dropped + len(line)
            else:
                kept.append(line)
        duplicates.append(copies)
        failed.append(bad)
        lost.append(dropped / max(1, len(text)))
        cleaned.append("\n".join(kept) if bad else text)
    base = (out["n_words"] < rules.min_words) | (
        100 * out["n_repeat_words"] > rules.max_repeated_percent * out["n_words"])
    out |= {"n_dup_lines": duplicates, "base_failed": base, "kept": ~base & (np.array(lost) <= rules.max_lost),
            "n_failed_lines": failed, "lost": lost, "text": cleaned}
    return pa.StructArray.from_arrays([pa.array(out[f.name], f.type) for f in _RESULT], fields=list(_RESULT))


def line_quality(rules: LineRules = LineRules()) -> Callable[[Column | str], Column]:
    """A column function: text to a struct of counts, verdict (``kept``) and cleaned ``text``.

    A null text counts as empty. An empty text has no words and is not kept.
    """

    @F.arrow_udf(RESULT_TYPE)
    def quality(texts: pa.Array) -> pa.Array:
        parts = [judge(part, rules) for part in chunks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    return quality


def clean_documents(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Keep the documents that pass, without their failed lines.

    Columns, their order and all other values stay as they are; repeated rows
    are judged alike, each for itself. Documents with a null or empty text go.
    """
    judged = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                         line_quality(rules)(docs[text_col]).alias("judged")).where("judged.kept")
    return judged.select(*[
        (F.col("judged.text") if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
