"""Packing tokenised documents into sequences of one length with little padding.

Whole sequences are cut off long documents. What remains is spread over as few
windows as possible by Karmarkar-Karp multiway differencing: it keeps merging
the two partial partitions with the largest imbalance so that they even each
other out. If a window comes out over capacity, the number of windows rises.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyframe.llm.words import Texts, portions

SEQUENCE_TOKENS = 2048
# Remainders are cut to pieces of at most this many tokens: smaller pieces even
# out better, larger ones keep more of a text together.
PIECE_TOKENS = 512
# Remainders are packed whenever they would fill about so many windows.
WINDOWS_AT_ONCE = 64
END_ID = 1
# Larger portions have fewer different words each.
TOKENISED_BYTES = 1 << 21
# Words whose ids a task remembers.
REMEMBERED_WORDS = 1_000_000

_LETTER, _MARK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1)]] = True
_MARK[[*b".,;:!?#*$%&()"]] = True


def balanced_partition(sizes: Sequence[int], parts: int) -> list[list[int]]:
    """Positions of sizes in ``parts`` groups with nearly equal sums."""
    # A partial partition: imbalance, sums in descending order (the least is 0), groups.
    heap = [(-size, i, [size] + [0] * (parts - 1), [[i]] + [[]] * (parts - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    if not heap:
        return [[] for _ in range(parts)]
    while len(heap) > 1:
        _, i, sums, groups = heapq.heappop(heap)
        _, _, other_sums, other_groups = heapq.heappop(heap)
        merged = sorted(
            ((a + b, g + h) for a, b, g, h in zip(sums, reversed(other_sums), groups, reversed(other_groups), strict=True)),
            key=lambda m: -m[0],
        )
        least = merged[-1][0]
        heapq.heappush(heap, (least - merged[0][0], i, [m[0] - least for m in merged], [m[1] for m in merged]))
    return heap[0][3]


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Positions of sizes in as few nearly equal windows as keep to ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = balanced_partition(sizes, windows)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return [group for group in groups if group]
        windows += 1


class WordIds:
    """Token ids of whole texts, with each different word tokenised once.

    Made for tokenizers that ignore case, drop white space, and never join
    letters and marks in one token. Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[int, bytes] = {}

    def _tokenise(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha():  # nothing to normalise or to split
            ids = [token.id for token in self.tokenizer.model.tokenize(text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def of_texts(self, texts: Texts) -> list[np.ndarray]:
        """The ids of each text."""
        texts = texts.lowered()
        letter, mark = _LETTER[texts.data], _MARK[texts.data]
        cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        cuts = np.setdiff1d(cuts, texts.offsets)
        starts, ends = (np.sort(np.concatenate([x, cuts])) for x in texts.word_spans)
        distinct, first, back = np.unique(texts.hash_spans(starts, ends), return_index=True, return_inverse=True)
        found = []
        for key, start, end in zip(distinct.tolist(), starts[first].tolist(), ends[first].tolist(), strict=True):
            ids = self.known.get(key)
            if ids is None:
                ids = self._tokenise(texts.data[start:end].tobytes())
                if len(self.known) < REMEMBERED_WORDS:
                    self.known[key] = ids
            found.append(ids)
        sizes = np.array([len(ids) // 4 for ids in found], dtype=np.int64)
        table = np.frombuffer(b"".join(found), dtype="<u4")
        # Each word's ids, in the order of the words.
        lengths, begins = sizes[back], (np.cumsum(sizes) - sizes)[back]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = table[np.repeat(begins - upto[:-1], lengths) + np.arange(upto[-1])]
        bounds = upto[np.searchsorted(starts, texts.offsets)]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The WordIds of a Python worker, which its tasks share."""
    if path not in _WORD_IDS:
        _WORD_IDS[path] = WordIds(path)
    return _WORD_IDS[path]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, piece_tokens: int = PIECE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Pieces of documents and their places in sequences.

    Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset, and ids (little-endian unsigned
    32-bit) unless these aren't wanted. Each document ends with the id 1, which
    is all that a null or empty text has.
    Each partition is packed by itself, so nothing is shuffled; sequence ids
    are unique, but not gapless. Repeated rows are packed as often as they occur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 33
        placed, waiting, waiting_tokens = [], [], 0

        def pack_waiting() -> None:
            nonlocal next_sequence, waiting, waiting_tokens
            for window in pack([len(piece[2]) // 4 for piece in waiting], sequence_tokens) if waiting else []:
                offset = 0
                for i in window:
                    placed.append((*waiting[i], next_sequence, offset))
                    offset += len(waiting[i][2]) // 4
                next_sequence += 1
            waiting, waiting_tokens = [], 0

        def rows() -> pa.RecordBatch:
            doc_id, start, ids, doc_tokens, sequence_id, offset = (list(c) for c in zip(*placed, strict=True))
            placed.clear()
            columns = {
                "doc_id": pa.array(doc_id, doc_type), "start": start, "length": [len(i) // 4 for i in ids],
                "ids_crc32": [zlib.crc32(i) for i in ids], "doc_tokens": doc_tokens, "sequence_id": sequence_id, "offset": offset,
            }
            return pa.RecordBatch.from_pydict(columns | ({"ids": ids} if with_ids else {}))

        for batch in batches:
            doc_type = batch["doc_id"].type
            texts = (ids for _, texts in portions(batch["text"], TOKENISED_BYTES) for ids in words.of_texts(texts))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                ids = ids.tobytes() + end
                tokens = len(ids) // 4
                whole = tokens - tokens % sequence_tokens
                for start in range(0, whole, sequence_tokens):
                    placed.append((doc_id, start, ids[4 * start : 4 * (start + sequence_tokens)], tokens, next_sequence, 0))
                    next_sequence += 1
                for start in range(whole, tokens, piece_tokens):
                    waiting.append((doc_id, start, ids[4 * start : 4 * (start + piece_tokens)], tokens))
                waiting_tokens += tokens - whole
                if waiting_tokens >= WINDOWS_AT_ONCE * sequence_tokens:
                    pack_waiting()
                if len(placed) >= 1000:
                    yield rows()
        pack_waiting()
        if placed:
            yield rows()

    columns = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", "text").mapInArrow(packed, columns + ", ids binary" * with_ids)
