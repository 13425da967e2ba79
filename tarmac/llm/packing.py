"""Packing documents into training sequences of several lengths.

Documents are tokenized and cut into windows of the longest context size.
What remains of each is routed to the shortest context size that holds it.
Each size is packed from the longest down; gaps in a window are filled with
the best-fitting pieces of the shorter sizes, and the last gap by cutting a
piece.  Sequences are then dealt to step groups so that every group has the
same mix of sizes and therefore about the same number of tokens.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (256, 512, 1024)
END_OF_DOCUMENT = 0
# Tokens of one training step that ``step_group`` gathers.
STEP_TOKENS = 65_536
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Where it stands in a text, it is one token, and the text on either side is tokenized apart.
SPECIAL_TOKEN = "<|endoftext|>"
# A blank between two other characters; there, the split pattern always begins a new piece.
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")

# Documents packed together before finished sequences leave the task.
_DOCS_AT_ONCE = 1000
_CACHED_WORDS = 500_000
# Steps that are dealt together at least, so that a rest spreads over many groups.
_STEPS_AT_ONCE = 8

PIECES = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, window int, step_group bigint")


class WordTokens(dict):
    """Tokens of a word with the blank before it, as little-endian 32-bit ids; encodes each word once.

    None for what is no word: nothing, or text with white space at an end.
    """

    def __init__(self, ranks_path: str):
        super().__init__()
        import tiktoken

        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL_TOKEN: len(ranks)})

    def encode(self, text: str) -> bytes:
        encoding = self._encoding
        ids = encoding.encode(text, allowed_special="all") if SPECIAL_TOKEN in text else encoding.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = ids = self.encode(" " + word) if word == word.strip() != "" else None
        return ids


def word_tokenizer(ranks_path: str) -> Callable[[str], np.ndarray]:
    """Tokenizer for a byte-level BPE given as a file of ranks.

    Words are encoded apart and looked up when they recur.  A blank beside
    other white space may belong to a longer piece, so the words around such
    places are encoded together.
    """
    words = WordTokens(ranks_path)

    def encode(text: str) -> np.ndarray:
        if SPECIAL_TOKEN in text:
            return np.frombuffer(words.encode(text), dtype="<u4")
        first, *rest = text.split(" ")
        try:
            if first == first.strip():
                return np.frombuffer(words.encode(first) + b"".join(map(words.__getitem__, rest)), dtype="<u4")
        except TypeError:  # something is no word
            pass
        first, *rest = _BETWEEN_WORDS.split(text)
        return np.frombuffer(words.encode(first) + b"".join([words[part] or words.encode(" " + part) for part in rest]), dtype="<u4")

    return encode


class _Packer:
    """Packs pieces (doc_id, start, ids, doc_tokens) of one task into sequences."""

    def __init__(self, windows: tuple[int, ...], part: int, step_tokens: int):
        self.windows, self.step_tokens = windows, step_tokens
        self.next_sequence = self.next_step = part << 40
        self.stock: list[list[tuple]] = [[] for _ in range(windows[-1] + 1)]  # by length
        self.lengths = 0  # bit n is set while there is a piece of n tokens
        self.tokens = 0
        self.done: list[tuple[int, list[tuple]]] = []

    def _store(self, piece: tuple) -> None:
        n = len(piece[2])
        self.stock[n].append(piece)
        self.lengths |= 1 << n
        self.tokens += n

    def _take(self, n: int) -> tuple:
        piece = self.stock[n].pop()
        if not self.stock[n]:
            self.lengths ^= 1 << n
        self.tokens -= n
        return piece

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest = self.windows[-1]
        whole = len(ids) - len(ids) % longest
        for at in range(0, whole, longest):
            self.done.append((longest, [(doc_id, at, ids[at:at + longest], len(ids))]))
        if whole < len(ids):
            self._store((doc_id, whole, ids[whole:], len(ids)))

    def _fill(self, window: int) -> None:
        """Close one sequence of exactly ``window`` tokens; the stock must hold as many."""
        held, gap = [], window
        while gap:
            fitting = self.lengths & ((2 << gap) - 1)
            if fitting:
                piece = self._take(fitting.bit_length() - 1)
            else:  # only longer pieces are left: cut the shortest
                doc_id, start, ids, total = self._take((self.lengths & -self.lengths).bit_length() - 1)
                piece = (doc_id, start, ids[:gap], total)
                self._store((doc_id, start + gap, ids[gap:], total))
            held.append(piece)
            gap -= len(piece[2])
        self.done.append((window, held))

    def pack(self, last: bool = False) -> pa.RecordBatch:
        """Finished sequences in full step groups.  Some of every size stay for
        the next call, so that the ``last`` one has full groups too; there, what
        cannot fill a window is laid out in sequences of powers of two."""
        while self.lengths:
            longest = self.lengths.bit_length() - 1
            window = next(w for w in self.windows if w >= longest)
            if window > self.tokens:
                if not last:
                    break
                window = 1 << (self.tokens.bit_length() - 1)
            self._fill(window)
        self.done.sort(key=lambda x: -x[0])
        total = sum(w for w, _ in self.done)
        # One sequence in so many stays; if that is each one, all do.
        every = max(1, total // (_STEPS_AT_ONCE * self.step_tokens))
        ready, kept = (self.done, []) if last else ([x for i, x in enumerate(self.done) if i % every], self.done[::every])
        # Copied, as the ids are views that would keep whole documents in memory.
        self.done = [(w, [(doc_id, start, ids.copy(), n) for doc_id, start, ids, n in held]) for w, held in kept]
        steps = round(sum(w for w, _ in ready) / self.step_tokens) or min(1, len(ready))
        rows = []
        for i, (window, held) in enumerate(ready):
            offset = 0
            for doc_id, start, ids, total in held:
                rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_sequence + i, offset, window,
                             self.next_step + i % steps))
                offset += len(ids)
        self.next_sequence += len(ready)
        self.next_step += steps
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        columns = list(zip(*rows)) or [[] for _ in kinds]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [c.split()[0] for c in PIECES.split(", ")])


def pack_documents(docs: DataFrame, ranks_path: str, windows: tuple[int, ...] = WINDOWS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pieces of the documents' tokens, laid out in sequences.

    Every document's ids are followed by ``END_OF_DOCUMENT``; each id lies in
    exactly one piece.  ``tokens`` holds a piece's ids as little-endian 32-bit
    numbers, ``offset`` its place in the sequence, ``window`` the sequence's
    length and ``step_group`` the training step it belongs to.  Sequences are
    full, so none needs padding: ``windows`` are powers of two, and the last
    few sequences of a task are shorter powers of two.

    Each task packs the documents it reads, so nothing is shuffled and a lost
    task repeats only its own.  Null and empty texts give one piece with the
    closing id; repeated rows are packed as often as they occur; rows without
    ``doc_id`` keep a null there.  Other columns are not read.  An empty table
    gives an empty result.
    """
    if any(w & (w - 1) for w in windows) or list(windows) != sorted(windows):
        raise ValueError("windows must be ascending powers of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(ranks_path)
        end = np.array([END_OF_DOCUMENT], dtype="<u4")
        packer = _Packer(windows, TaskContext.get().partitionId(), step_tokens)
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                part = batch.slice(at, _DOCS_AT_ONCE)
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    packer.add(doc_id, np.concatenate([encode(text or ""), end]))
                yield packer.pack()
        yield packer.pack(last=True)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES)
