"""Token ids and token counts of whole texts with public tokenizer files."""

from __future__ import annotations

import os
import sys

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core.

from collections.abc import Callable, Iterator
from itertools import chain
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.sources.tables import load_table

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]
SpanEncoder = Callable[[str], Spans]


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_slices(batch: pa.RecordBatch, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts with about ``most_bytes`` of text each; longer texts stay whole."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(upto // most_bytes, prepend=-1))
    for start, end in zip(cuts, np.append(cuts[1:], len(batch))):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # workers share the memory beside the executor's heap


class WordTokens:
    """Encodes texts word by word, each distinct word once.

    Right only for tokenizers that drop white space before merging and always cut
    between a letter and a punctuation mark, so that no token depends on what lies
    beyond.  The first ``most_words`` words are kept, which holds the frequent ones;
    further words are encoded once for each call.
    """

    divider = "\u00bd"

    def __init__(self, path: str, most_words: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.divider_ids = self.tokenizer.encode(self.divider, add_special_tokens=False).ids
        self.words = pa.array([], pa.large_string())
        self.ids, self.starts = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _encoded(self, words: list[str], together: int = 200) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of groups of words, and the number of ids of each word.

        A group is encoded as one text with a divider between its words, which is faster
        than single words.  Where a word holds the divider itself, its group is encoded word by word.
        """
        groups = [words[k:k + together] for k in range(0, len(words), together)]
        texts = [f" {self.divider} ".join(g) for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            dividers = np.flatnonzero(ids == self.divider_ids[0])
            if len(self.divider_ids) == 1 and len(dividers) == len(group) - 1:
                yield np.delete(ids, dividers), np.diff(dividers, prepend=-1, append=len(ids)) - 1
            else:
                single = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                yield np.fromiter(chain.from_iterable(single), np.uint32), np.array([len(i) for i in single])

    def _learn(self, words: list[str], n: int) -> None:
        """Write the ids of ``words`` into the table from row ``n`` on."""
        for at in range(0, len(words), 20_000):
            part = words[at:at + 20_000]
            found, sizes = map(np.concatenate, zip(*self._encoded(part)))
            upto = self.starts[n] + np.cumsum(sizes)
            while upto[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while n + len(part) + 1 > len(self.starts):
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.ids[self.starts[n]:upto[-1]] = found
            self.starts[n + 1:n + 1 + len(part)] = upto
            n += len(part)

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every word its row in the table, and the word offsets of the texts."""
        # Marks behind words become words of their own, which leaves fewer distinct ones.
        apart = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()),
                                           "([A-Za-z])([.,;:!?$%&*#])", r"\1 \2")
        lists = pc.ascii_split_whitespace(apart)
        filled = pc.not_equal(lists.flatten(), "")  # white space at an end leaves an empty word
        offsets = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[
            lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        coded = lists.flatten().filter(filled).dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self.words)
        new, kept = coded.dictionary.filter(found.is_null()), len(self.words)
        self._learn(new.to_pylist(), kept)
        rows = found.fill_null(-1).to_numpy().astype(np.int64)
        rows[rows < 0] = np.arange(kept, kept + len(new))
        if len(new) and kept < self.most_words:
            self.words = pa.concat_arrays([self.words, new.slice(0, self.most_words - kept)])
        return rows[coded.indices.to_numpy()], offsets

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        rows, offsets = self._words(texts)
        upto = np.concatenate([[0], np.cumsum(self.starts[rows + 1] - self.starts[rows])])
        return upto[offsets[1:]] - upto[offsets[:-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and the offsets of the texts in it."""
        rows, offsets = self._words(texts)
        first, sizes = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(upto[-1]) + np.repeat(first - upto[:-1], sizes)
        return self.ids[at], upto[offsets]


def span_encoder(path: str) -> SpanEncoder:
    """A function from a text to its token ids with the start and end character of each."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def encode(text: str) -> Spans:
            pieces = model.encode(text, return_type="proto").pieces
            data = np.frombuffer(text.encode(), np.uint8)
            character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # the library's offsets count bytes
            ids, begin, end = (np.array([getattr(p, k) for p in pieces], np.int64) for k in ("id", "begin", "end"))
            return ids, character[begin], character[end]
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> Spans:
            found = tokenizer.encode(text, add_special_tokens=False)
            spans = np.array(found.offsets, np.int64).reshape(-1, 2)
            return np.array(found.ids, np.int64), spans[:, 0], spans[:, 1]
    return encode


def _boundary(text: str, left: Spans, right: Spans, low: int, high: int) -> int | None:
    """A place between ``low`` and ``high`` where both encodings can be joined, near the middle.

    Such a place lies between a word and the white space after it.  The supported
    tokenizers always cut there, whatever lies before or behind, and both
    encodings must show the cut.
    """
    middle = (low + high) // 2
    for at in sorted(range(low + 1, high), key=lambda k: abs(k - middle)):
        if text[at].isspace() and not text[at - 1].isspace():
            if all(np.count_nonzero(s < at) == np.count_nonzero(e <= at) for _, s, e in (left, right)):
                return at
    return None


def spliced_ids(text: str, encode: SpanEncoder, chunk: int = 65_536, overlap: int = 256) -> np.ndarray:
    """The token ids of a huge text, encoded in overlapping chunks.

    Neighbouring chunks are joined at a boundary that both share in their overlap.
    Where there is none, the overlap is doubled, up to half a chunk; then the left
    chunk itself is doubled, in the end to the whole text.
    """
    parts, done, until = [], 0, min(chunk, len(text))
    left = encode(text[:until])
    while until < len(text):
        lap, joint = overlap, None
        while joint is None and lap <= (until - done) // 2:
            start = until - lap
            ids, s, e = encode(text[start:start + lap + chunk])
            right = (ids, s + start, e + start)
            joint = _boundary(text, left, right, start, until)
            lap *= 2
        if joint is None:
            until = min(len(text), done + 2 * (until - done))
            ids, s, e = encode(text[done:until])
            left = (ids, s + done, e + done)
            continue
        parts.append(left[0][left[1] < joint])
        behind = right[1] >= joint
        left, done, until = tuple(x[behind] for x in right), joint, min(len(text), start + lap // 2 + chunk)
    return np.concatenate([*parts, left[0]])


def _state(kind: Callable[[str], object], path: str) -> object:
    """One tokenizer for each path and worker process.

    The package is sent to the workers by value, so that its own globals are new in
    every task.  A module of the worker process outlasts them.
    """
    kept = vars(sys.modules.setdefault("quadrat_tokenizers", ModuleType("quadrat_tokenizers")))
    key = f"{kind.__name__}:{path}"
    if key not in kept:
        kept[key] = kind(path)
    return kept[key]


def word_tokens(path: str) -> WordTokens:
    """The worker's word table for the tokenizer at ``path``."""
    return _state(WordTokens, path)


def count_tokens(docs: DataFrame, tokenizer: str, words_apart: bool = False, limit: int = 2048,
                 chunk: int = 65_536, overlap: int = 256) -> DataFrame:
    """Count the tokens of every text; returns one row per input row.

    ``tokenizer`` is a ``.json`` or ``.model`` file that every worker can read.
    Texts of more than ``chunk`` characters are encoded in overlapping chunks, the
    others whole.  ``words_apart`` says that the tokenizer drops white space, so
    that distinct words need encoding only once.

    Columns: doc_id, n_bytes (UTF-8), n_tokens and over_limit.  A null text counts
    as empty and has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = lambda text: _state(span_encoder, tokenizer)(text)
        for batch in chain.from_iterable(map(text_slices, batches)):
            texts = pc.fill_null(batch.column("text"), "")
            n = np.zeros(len(texts), np.int64)
            huge = pc.greater(pc.utf8_length(texts), chunk).to_numpy(zero_copy_only=False)
            short = texts.filter(pa.array(~huge))
            if words_apart:
                n[~huge] = word_tokens(tokenizer).counts(short)
            else:
                n[~huge] = [len(encode(t.as_py())[0]) for t in short]
            for k in np.flatnonzero(huge):
                n[k] = len(spliced_ids(texts[k].as_py(), encode, chunk, overlap))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents and mark those beyond one training window."""
    return count_tokens(load_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), words_apart=True)
