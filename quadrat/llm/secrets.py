"""Secrets in texts: fixed patterns, and a small character network for what they miss.

Three patterns find assignments, cloud access keys and long hex strings.  Every
other long run of key characters with a digit is a candidate.  A convolutional
network reads the candidate with its surroundings and gives the probability that it
is a secret.

The network is trained on labelled findings: pattern matches in a bounded sample of
the corpus, made-up credentials in public formats put into contexts of the corpus,
and as counterexamples the sample's other candidates (numbers, addresses, codes),
without those that look like a credential in such a format.
Its scores are calibrated on findings held back from training, and the threshold is
the highest one that still finds the demanded share of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.sources.tables import load_table

KINDS = ("assign", "access", "hex", "model")
SPANS = "array<struct<kind string, start long, end long>>"
Span = tuple[str, int, int]

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}")

# Public credential formats for training: prefix, alphabet, length of the random part.
_BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
FORMATS = (("ghp_", _BASE62, 36), ("sk_live_", _BASE62, 24), ("glpat-", _BASE62 + "_-", 20), ("xoxb-", _BASE62, 32),
           ("AIza", _BASE62 + "_-", 35), ("eyJ", _BASE62 + "_-", 60), ("", _BASE62 + "+/", 40), ("", "0123456789abcdef", 20))

# Text in these formats.  Lengths vary behind a prefix; without one the mix of characters tells a key from a number or path.
_FORMATTED = re.compile(
    "|".join(f"(?<![A-Za-z0-9]){prefix}[{alphabet}]{{16,}}" for prefix, alphabet, _ in FORMATS if prefix)
    + r"|(?<![A-Za-z0-9+/])(?=[^A-Z]{0,39}[A-Z])(?=[^a-z]{0,39}[a-z])(?=[^0-9]{0,39}[0-9])"
    + r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
    + r"|(?<![A-Za-z0-9])(?=[0-9]{0,19}[a-f])(?=[a-f]{0,19}[0-9])[0-9a-f]{20}(?![A-Za-z0-9])")

BEFORE, INSIDE, AFTER = 24, 48, 8
WIDTH = BEFORE + INSIDE + AFTER


def base_spans(text: str) -> list[Span]:
    """The pattern matches, by start and then kind."""
    found: list[Span] = []
    low = text.lower()
    if any(k in low for k in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Runs of key characters with a digit that no known span touches."""
    if not re.search(r"[0-9]", text):
        return []
    return [m.span() for m in _CANDIDATE.finditer(text)
            if not any(m.start() < end and start < m.end() for _, start, end in known)]


def windows(text: str, start: int, end: int) -> list[str]:
    """The candidate in parts of ``INSIDE`` characters, each with its surroundings, to a fixed width."""
    return [(text[max(0, at - BEFORE):at].rjust(BEFORE, "\0") + text[at:min(end, at + INSIDE)].ljust(INSIDE, "\0")
             + text[min(end, at + INSIDE):][:AFTER].ljust(AFTER, "\0")) for at in range(start, end, INSIDE)]


def _codes(texts: list[str]) -> np.ndarray:
    """Characters as numbers below 98: printable ASCII, padding, and one for all others."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(texts), WIDTH)
    return np.where((codes >= 32) & (codes < 127), codes - 32, np.where(codes == 0, 96, 97)).astype(np.int64)


@dataclass
class CharacterNetwork:
    """Character vectors, one convolution, the maximum over all places, a logistic output."""

    letters: np.ndarray  # 98 x vector
    filters: np.ndarray  # taps * vector x filters
    shift: np.ndarray
    output: np.ndarray
    bias: float
    scale: float = 1.0
    threshold: float = 0.5
    taps: int = 5

    def _hidden(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self.letters[codes]
        places = WIDTH - self.taps + 1
        rows = np.concatenate([vectors[:, k:k + places] for k in range(self.taps)], axis=2)
        return rows, np.maximum(0, rows @ self.filters + self.shift)

    def logits(self, texts: list[str]) -> np.ndarray:
        """The raw scores of windows."""
        return np.concatenate([self._hidden(_codes(texts[k:k + 1024]))[1].max(1) @ self.output + self.bias
                               for k in range(0, len(texts), 1024)]) if texts else np.zeros(0)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Calibrated probabilities of windows."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(texts), -50, 50)))

    @classmethod
    def train(cls, texts: list[str], labels: np.ndarray, recall: float = 0.98, filters: int = 24, size: int = 8,
              steps: int = 500, seed: int = 3) -> CharacterNetwork:
        """Fit by Adam on four fifths of the windows; calibrate and set the threshold on the rest."""
        rng = np.random.default_rng(seed)
        taps = 5
        parts = [rng.normal(0, 0.5, (98, size)), rng.normal(0, 0.2, (taps * size, filters)), np.zeros(filters),
                 rng.normal(0, 0.2, filters), np.zeros(1)]
        codes, y = _codes(texts), labels.astype(float)
        order = rng.permutation(len(texts))
        held, fit = order[:len(order) // 5], order[len(order) // 5:]
        ones, zeros = fit[y[fit] == 1], fit[y[fit] == 0]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for step in range(1, steps + 1):
            batch = np.concatenate([rng.choice(ones, 64), rng.choice(zeros, 64)])
            model = cls(*parts[:4], float(parts[4][0]))
            rows, hidden = model._hidden(codes[batch])
            top = hidden.argmax(1)
            pooled = np.take_along_axis(hidden, top[:, None], 1)[:, 0]
            error = (1 / (1 + np.exp(-(pooled @ parts[3] + parts[4]))) - y[batch]) / len(batch)
            back = error[:, None] * parts[3] * (pooled > 0)
            chosen = rows[np.arange(len(batch))[:, None], top]  # batch x filters x taps * vector
            down = (back[:, :, None] * parts[1].T[None]).reshape(len(batch), filters, taps, size)
            letters = np.zeros_like(parts[0])
            np.add.at(letters, codes[batch][np.arange(len(batch))[:, None, None], top[:, :, None] + np.arange(taps)], down)
            slopes = [letters, np.einsum("bf,bfk->kf", back, chosen), back.sum(0), pooled.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-5 * parts[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                parts[k] = parts[k] - 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        model = cls(*parts[:4], float(parts[4][0]))
        raw, truth = model.logits([texts[k] for k in held]), y[held]
        loss = lambda s: np.logaddexp(0, np.where(truth == 1, -1, 1) * s * raw).sum()
        model.scale = float(min(np.geomspace(0.05, 4, 40), key=loss))
        scores = np.sort(1 / (1 + np.exp(-np.clip(model.scale * raw[truth == 1], -50, 50))))
        model.threshold = float(scores[int((1 - recall) * len(scores))]) if len(scores) else 0.5
        return model


def labelled_findings(docs: DataFrame, sample_docs: int = 20_000, most: int = 20_000) -> DataFrame:
    """Windows with ``label`` 1 for pattern matches and 0 for other candidates, from about ``sample_docs`` documents."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in filter(None, batch.column("text").to_pylist()):
                known = base_spans(text)
                rows += [(w, 1) for _, s, e in known for w in windows(text, s, e)[:1]]
                places = candidates(text, known)
                unclear = [p for p in places if _FORMATTED.search(text[slice(*p)])]  # likely secrets without a pattern
                rows += [(w, 0) for p in places if p not in unclear for w in windows(text, *p)[:1]]
                at = len(text) // 2  # an ordinary passage
                if not any(start < at + 14 and at < end for start, end in unclear):
                    rows.append((windows(text, at, min(len(text), at + 14))[0], 0))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.int64())], ["window", "label"])

    total = max(1, docs.count())
    return (docs.where(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(total)) < sample_docs).select("text")
            .mapInArrow(label, "window string, label long").where("length(window) > 0")
            .distinct().orderBy(F.xxhash64("window"), "label").limit(most))


def train_detector(docs: DataFrame, sample_docs: int = 20_000, recall: float = 0.98) -> CharacterNetwork | None:
    """Train the network on a bounded sample of ``docs``; None where it holds no text."""
    rows = labelled_findings(docs, sample_docs).collect()
    texts, labels = [r[0] for r in rows], [r[1] for r in rows]
    plain = [t for t, y in zip(texts, labels) if not y]
    if len(plain) < 20:
        return None
    rng = np.random.default_rng(29)
    for k in range(max(400, len(plain) // 4)):
        prefix, alphabet, length = FORMATS[k % len(FORMATS)]
        around = plain[int(rng.integers(len(plain)))]
        made = around[:BEFORE] + prefix + "".join(rng.choice(list(alphabet), length))
        texts.append(windows(made + around[-AFTER:], BEFORE, len(made))[0])
        labels.append(1)
    return CharacterNetwork.train(texts, np.array(labels), recall)


def secret_spans(text: str, model: CharacterNetwork | None) -> list[Span]:
    """All secrets of a text: pattern matches and the candidates that the network accepts."""
    known = base_spans(text)
    places = candidates(text, known) if model else []
    if not places:
        return known
    parts = [windows(text, *p) for p in places]
    scores = iter(model.probabilities([w for p in parts for w in p]))
    added = [("model", s, e) for (s, e), p in zip(places, parts) if max([next(scores) for _ in p]) >= model.threshold]
    return sorted(known + added, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, model: CharacterNetwork | None) -> DataFrame:
    """doc_id and ``secrets`` (kind, start, end in code points) of every row; a null text has none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t or "", model)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def mask_secrets(docs: DataFrame, model: CharacterNetwork | None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by a single mask."""

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in secret_spans(text or "", model):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            texts = pa.array([clean(t) for t in batch.column(k).to_pylist()], batch.schema.field(k).type)
            yield batch.set_column(k, batch.schema.field(k), texts)

    return docs.mapInArrow(scan, docs.schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets by pattern, a checksum of the pattern spans, and all spans as text."""
    joined = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    return (find_secrets(docs, train_detector(docs))
            .withColumn("base", F.expr("filter(secrets, s -> s.kind <> 'model')"))
            .select("doc_id", *[F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}")
                                for k in KINDS[:3]],
                    F.sha2(joined("base"), 256).alias("base_sha256"), joined("secrets").alias("spans")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of all documents."""
    return secret_report(load_table(spark, data_dir, "documents"))
