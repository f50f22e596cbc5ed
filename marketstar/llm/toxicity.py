"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text and one on what sets toxic
text apart from it. Each window of a document is compressed twice, with the
ordinary dictionary and with both, and what the second saves tells how close
the window is to toxic text: ordinary windows save next to nothing. How much a
saving of so many bytes says is calibrated on labelled documents, and so is the
step from a document's sum to a score between 0 and 1.

A toxic document is mostly made of ordinary words. The toxic dictionary is
therefore trained on fragments of words that toxic documents hold far more
often than ordinary ones, which also catches inflected and compound forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.words import chunks, flat_bytes

_WORD = re.compile(r"[^\W\d_]+")
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
#: Savings are told apart from -5 to 30 bytes.
_LOW, _STEPS = -5, 36


@dataclass(frozen=True)
class Training:
    """Bounds and sizes of the fitted model. The sample is bounded; scoring never is."""

    #: Most labelled documents of each class that are fetched, with their whole texts.
    max_documents: int = 2000
    #: Bytes of the two dictionaries, and about the bytes of a window.
    toxic_bytes: int = 1024
    ordinary_bytes: int = 4096
    window: int = 160
    #: Letters of a fragment, and how many times more toxic than ordinary documents must hold it.
    fragment: int = 5
    min_excess: float = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration of what they save."""

    ordinary: bytes
    toxic: bytes
    window: int
    evidence: np.ndarray
    slope: float
    offset: float


class _Savings:
    """Compresses windows with and without the toxic dictionary."""

    def __init__(self, ordinary: bytes, toxic: bytes, window: int):
        # Only matches of six bytes or more count, so that syllables shared by all words save nothing.
        how = zstandard.ZstdCompressionParameters(
            window_log=14, hash_log=14, chain_log=14, search_log=3, min_match=6, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        raw = lambda content: zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=how)
        self.plain, self.both, self.window = raw(ordinary), raw(toxic + ordinary), window

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The step of each window's saving, and the text it belongs to."""
        data, text_start = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # A window starts at the first blank after each multiple of its size, and at each text.
        blanks = np.append(np.flatnonzero(_SPACE[data]), len(data))
        marks = np.arange(self.window, len(data), self.window)
        start = np.unique(np.concatenate((blanks[np.searchsorted(blanks, marks)], text_start[:-1])))
        start = start[start < len(data)]
        spans = np.stack((start, np.diff(np.append(start, len(data)))), axis=1).astype(np.uint64)
        windows = zstandard.BufferWithSegments(data.tobytes(), spans.tobytes())
        saved = self._sizes(self.plain, windows) - self._sizes(self.both, windows)
        return np.clip(saved - _LOW, 0, _STEPS - 1), np.searchsorted(text_start, start, "right") - 1

    @staticmethod
    def _sizes(compressor: zstandard.ZstdCompressor, windows: zstandard.BufferWithSegments) -> np.ndarray:
        out = compressor.multi_compress_to_buffer(windows, threads=0)
        return np.fromiter(map(len, out), np.int64, len(out))


def _lower(texts: list[str]) -> pa.Array:
    return pa.array([t.lower() for t in texts], pa.large_string())


def _fragments(text: str, size: int) -> set[str]:
    return {w[i : i + size] for w in set(_WORD.findall(text)) for i in range(max(1, len(w) - size + 1))}


def _marked(text: str, marks: set[str], size: int) -> str:
    """What the marked fragments cover of the words of a text."""
    parts = []
    for w in _WORD.findall(text):
        covered = bytearray(len(w))
        for i in range(max(1, len(w) - size + 1)):
            if w[i : i + size] in marks:
                covered[i : i + size] = b"\1" * min(size, len(w) - i)
        parts += "".join(c if k else " " for c, k in zip(w, covered)).split()
    return " " + " ".join(parts) + " " if parts else ""


def _dictionary(samples: list[str], size: int) -> bytes:
    """Train a dictionary's content; a small sample is its own dictionary."""
    data = [s.encode() for s in samples if s]
    if len(data) < 100 or sum(map(len, data)) < 10 * size:
        return b"".join(data)[-size:]
    return zstandard.train_dictionary(size, data).as_bytes()[-size:]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic regression, by Newton's method."""
    beta, z = np.zeros(2), np.stack((x, np.ones(len(x))), axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        hessian = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag([1e-2, 1e-3])
        step = np.linalg.solve(hessian, z.T @ (weight * (y - p)) - np.array([1e-2, 1e-3]) * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit(toxic: list[str], ordinary: list[str], toxic_share: float, how: Training = Training()) -> ToxicityModel:
    """Fit a model to texts of both classes; ``toxic_share`` is the share of toxic documents to expect.

    Half of the texts train the dictionaries and the other half calibrates.
    """
    toxic, ordinary = [t.lower() for t in toxic], [t.lower() for t in ordinary]
    if not toxic or not ordinary:
        return ToxicityModel(b" ", b" ", how.window, np.zeros(_STEPS), 0.0, 5.0 if toxic else -5.0)
    learn = lambda texts: texts[::2]
    often, seldom = (Counter(g for t in learn(texts) for g in _fragments(t, how.fragment)) for texts in (toxic, ordinary))
    n, m = len(learn(toxic)), len(learn(ordinary))
    marks = {g for g, c in often.items() if c >= max(2, 0.005 * n) and c / n > how.min_excess * (seldom[g] + 0.5) / m}
    pieces = [t[i : i + 300] for t in learn(ordinary) for i in range(0, len(t), 300)]
    parts = (_dictionary(pieces, how.ordinary_bytes) or b" ", _dictionary([_marked(t, marks, how.fragment) for t in learn(toxic)], how.toxic_bytes) or b" ")
    savings = _Savings(*parts, how.window)
    held = [(_lower(texts[1::2] or texts), label) for texts, label in ((ordinary, 0), (toxic, 1))]
    seen = [savings.of(texts) for texts, _ in held]
    counts = [np.bincount(steps, minlength=_STEPS) + 0.5 for steps, _ in seen]
    evidence = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    x = np.concatenate([np.bincount(row, weights=evidence[steps], minlength=len(texts)) for (steps, row), (texts, _) in zip(seen, held)])
    y = np.repeat([0.0, 1.0], [len(texts) for texts, _ in held])
    share = min(max(toxic_share, 0.01), 0.99)
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    return ToxicityModel(*parts, how.window, evidence, *_logistic(x, y, weight))


def fit_labelled(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> ToxicityModel:
    """Fit a model to labelled documents: ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.

    At most ``max_documents`` of each class, chosen by a hash of their id, are
    fetched. Rows without a text or a label are left out.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    count = dict(known.groupBy("toxic").count().collect())
    sample = {}
    for label in (0, 1):
        some = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.max_documents)
        rows = docs.where("text is not null").join(F.broadcast(some), "doc_id").select("doc_id", "text").collect()
        sample[label] = [r.text for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]
    return fit(sample[1], sample[0], count.get(1, 0) / max(1, sum(count.values())), how)


def scores(texts: pa.Array, model: ToxicityModel, savings: _Savings) -> np.ndarray:
    steps, row = savings.of(_lower([t or "" for t in texts.to_pylist()]))
    total = np.bincount(row, weights=model.evidence[steps], minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(model.slope * total + model.offset, -30, 30)))


def toxicity(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function: text to a score from 0 to 1, higher for text that is likelier toxic.

    A null text scores as an empty one, and repeated texts score alike.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        savings = _Savings(model.ordinary, model.toxic, model.window)
        return pa.array(np.concatenate([np.zeros(0), *(scores(part, model, savings) for part in chunks(texts))]))

    return score
