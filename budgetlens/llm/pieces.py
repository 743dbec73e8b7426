"""SentencePiece encoding and decoding by suffix-array matching.

Texts are split before each run of spaces, which no piece crosses. The distinct
chunks of a batch are joined and indexed by a suffix array. A binary search in it
gives the range of places where each piece of the vocabulary stands. These places,
sorted by position, are the edges of a graph over the joined text, and relaxing it
gives each chunk's pieces: starting from single characters, the best-scored edge
over two neighbouring symbols replaces them until none is left. That is the order
in which a byte-pair model merges, so the result is the model's own.

Characters outside the vocabulary become byte pieces, which decoding joins again.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from budgetlens.llm.common import portions, texts_of

SPACE_MARK = "▁"
CHUNK = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
#: Characters that are indexed at a time, and chunks whose pieces a task remembers.
INDEX_CHARACTERS, CACHE_CHUNKS = 500_000, 300_000
#: Chunks of more characters are relaxed one by one with a heap.
LONG_CHUNK = 60
#: No piece is longer than this.
MAX_PIECE = 31


class SuffixIndex:
    """Places of strings in a sequence of small integers (0 separates and matches nothing)."""

    def __init__(self, codes: np.ndarray, letters: int, longest: int):
        self.bits = max(1, int(letters).bit_length())
        self.width = span = 62 // self.bits
        self.levels, n = [], len(codes)
        key = self._pack(np.lib.stride_tricks.sliding_window_view(np.pad(codes, (0, span)), span)[:n])
        while True:
            self.order = np.argsort(key, kind="stable")
            ordered = key[self.order]
            new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
            self.first = np.concatenate([np.flatnonzero(new), [n]])
            self.levels.append(ordered[new])
            if span >= longest:
                break
            # Ranks of twice as many characters, from those of each half.
            rank = np.zeros(n + span, np.int64)
            rank[self.order] = np.cumsum(new) - 1
            key = (rank[:n] << 31) | rank[span:]
            span *= 2
        self.span = span

    def _pack(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes), np.int64)
        for i in range(self.width):
            out = (out << self.bits) | codes[:, i]
        return out

    def _ranks(self, strings: np.ndarray, sizes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Range of ranks of the suffixes that start with each string."""
        held = self.levels[level]
        if level == 0:
            low = self._pack(strings)
            high = low + (np.int64(1) << (self.bits * (self.width - np.minimum(sizes, self.width))))
        else:
            half = strings.shape[1] // 2
            a, b = self._ranks(strings[:, :half], np.minimum(sizes, half), level - 1)
            c, d = self._ranks(strings[:, half:], np.maximum(sizes - half, 0), level - 1)
            long = sizes > half
            low = np.where(long, (a << 31) | c, a << 31)
            high = np.where(long, np.where(b > a, (a << 31) | d, low), b << 31)
        return np.searchsorted(held, low), np.searchsorted(held, high)

    def places(self, strings: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ``(place, string)`` pairs; ``strings`` has a row of codes for each, zeros after its end."""
        wide = np.zeros((len(strings), self.span), np.int64)
        wide[:, :strings.shape[1]] = strings[:, :self.span]
        low, high = self._ranks(wide, sizes, len(self.levels) - 1)
        low, high = self.first[low], self.first[high]
        times = np.maximum(high - low, 0)
        inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return self.order[np.repeat(low, times) + inside], np.repeat(np.arange(len(sizes)), times)


class PieceCodec:
    """Encodes and decodes texts with a SentencePiece byte-pair model file."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        text = {i: model.id_to_piece(i) for i in plain}
        self.single = {p: i for i, p in text.items() if len(p) == 1}
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.bytes_of = [text[i].replace(SPACE_MARK, " ").encode() if i in text else b"" for i in ids]
        for value, i in self.byte.items():
            self.bytes_of[i] = bytes([value])
        # Pieces to search for, best score first, so that a row number is a priority.
        long = sorted((i for i in plain if len(text[i]) > 1), key=lambda i: -model.get_score(i))
        scores = np.array([model.get_score(i) for i in long])
        self.priority = np.searchsorted(np.unique(-scores), -scores)
        self.ids = np.array(long, np.int64)
        self.sizes = np.array([len(text[i]) for i in long])
        if self.sizes.max() > MAX_PIECE or any(SPACE_MARK in text[i].lstrip(SPACE_MARK) for i in long):
            raise ValueError("pieces must be short and have spaces at their start only")
        self.letters = np.array(sorted({ord(c) for i in long for c in text[i]}))
        self.strings = np.zeros((len(long), self.sizes.max()), np.int64)
        for row, i in enumerate(long):
            self.strings[row, :len(text[i])] = np.searchsorted(self.letters, [ord(c) for c in text[i]]) + 1
        self.known: dict[str, bytes] = {}

    def _edges(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges as ``place * 32 + length``, sorted, and their pieces."""
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        codes = np.where(self.letters[at] == points, at + 1, 0)
        # Number the letters at hand alone, so that more fit into a key.
        here = np.unique(np.concatenate([[0], codes]))
        number = np.full(len(self.letters) + 1, -1)
        number[here] = np.arange(len(here))
        strings = number[self.strings]
        able = (strings >= 0).all(axis=1)
        index = SuffixIndex(number[codes], len(here), self.strings.shape[1])
        place, row = index.places(strings[able], self.sizes[able])
        row = np.flatnonzero(able)[row]
        key = place * (MAX_PIECE + 1) + self.sizes[row]
        order = np.argsort(key)
        return key[order], row[order]

    def _relax(self, chunk_of: np.ndarray, chunk_end: np.ndarray, key: np.ndarray, row: np.ndarray,
               starts: np.ndarray) -> np.ndarray:
        """Starts of the pieces left after merging, one merge in every chunk at a time."""
        done = []
        while len(starts) > 1:
            chunk = chunk_of[starts]
            end = np.minimum(np.append(starts[2:], len(chunk_of)), chunk_end[chunk[1:]])
            pair = np.flatnonzero((chunk[:-1] == chunk[1:]) & (end - starts[:-1] <= MAX_PIECE))
            wanted = starts[pair] * (MAX_PIECE + 1) + end[pair] - starts[pair]
            at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            hit = key[at] == wanted if len(key) else np.zeros(len(at), bool)
            pair, at = pair[hit], at[hit]
            if not len(pair):
                break
            order = (self.priority[row[at]] << 32) | pair
            group = chunk[pair]
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            merged = (np.minimum.reduceat(order, first) & 0xFFFFFFFF) + 1
            # Chunks without an edge are finished.
            live = np.isin(chunk, group[first])
            done.append(starts[~live])
            live[merged] = False
            starts = starts[live]
        return np.sort(np.concatenate([*done, starts]))

    def _relax_long(self, lo: int, hi: int, key: np.ndarray, row: np.ndarray) -> list[int]:
        """The same for the chunk between ``lo`` and ``hi``, by a heap of its edges."""
        a, b = np.searchsorted(key, [lo * (MAX_PIECE + 1), hi * (MAX_PIECE + 1)])
        edges = dict(zip(key[a:b].tolist(), self.priority[row[a:b]].tolist(), strict=True))
        after = {i: i + 1 for i in range(lo, hi)}
        before = {i + 1: i for i in range(lo, hi)}
        heap: list[tuple[int, int, int, int]] = []

        def push(i: int) -> None:
            j = after.get(i, hi)
            k = after.get(j) if j < hi else None
            if k is not None and k - i <= MAX_PIECE and (p := edges.get(i * (MAX_PIECE + 1) + k - i)) is not None:
                heapq.heappush(heap, (p, i, j, k))

        for i in range(lo, hi):
            push(i)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if after.get(i) == j and after.get(j) == k:
                del after[j]
                after[i], before[k] = k, i
                push(i)
                if i > lo:
                    push(before[i])
        return sorted(after)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        # A zero, which no longer piece holds, keeps the chunks apart.
        points = np.frombuffer("\0".join(chunks).encode("utf-32-le") + b"\0\0\0\0", "<u4").astype(np.int64)
        begin = np.cumsum(sizes + 1) - sizes - 1
        chunk_of = np.repeat(np.arange(len(chunks)), sizes + 1)
        key, row = self._edges(points)
        inside = np.ones(len(points), bool)
        inside[begin + sizes] = False
        long = np.flatnonzero(sizes > LONG_CHUNK)
        short = inside & (sizes <= LONG_CHUNK)[chunk_of]
        starts = np.sort(np.concatenate([self._relax(chunk_of, begin + sizes, key, row, np.flatnonzero(short)), *[
            self._relax_long(begin[c], begin[c] + sizes[c], key, row) for c in long]])).astype(np.int64)
        ends = np.minimum(np.append(starts[1:], len(points)), (begin + sizes)[chunk_of[starts]])
        wide = ends - starts > 1
        ids = np.empty(len(starts), np.int32)
        ids[wide] = self.ids[row[np.searchsorted(key, starts[wide] * (MAX_PIECE + 1) + (ends - starts)[wide])]]
        letters, at = np.unique(points[starts[~wide]], return_inverse=True)
        ids[~wide] = np.array([self.single.get(chr(c), -1) for c in letters], np.int32)[at]
        cuts = np.searchsorted(starts, begin)
        packed, out = ids.tobytes(), []
        strange = set(chunk_of[starts[ids < 0]].tolist())
        for c, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(starts)], strict=True)):
            if c in strange:
                found: list[int] = []
                for i, s in zip(ids[a:b].tolist(), starts[a:b].tolist(), strict=True):
                    found += [i] if i >= 0 else [self.byte[x] for x in chr(points[s]).encode()]
                out.append(np.array(found, np.int32).tobytes())
            else:
                out.append(packed[4 * a:4 * b])
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text. An empty text has none."""
        split = [CHUNK.findall(SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts]
        if len(self.known) > CACHE_CHUNKS:
            self.known.clear()
        known = self.known
        new = list({c for found in split for c in found if c not in known})
        part = np.cumsum(np.fromiter(map(len, new), np.int64, len(new))) // INDEX_CHARACTERS
        for p in np.unique(part):
            some = new[slice(*np.searchsorted(part, [p, p + 1]))]
            known.update(zip(some, self._encode_chunks(some), strict=True))
        return [np.frombuffer(b"".join([known[c] for c in found]), np.int32) for found in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids."""
        table = self.bytes_of
        return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``doc_id, n_pieces, pieces, restored``.

    ``restored`` tells whether decoding gives the text back; only texts that hold
    the space mark (U+2581) itself differ, as it stands for a space. Null and empty
    texts have no pieces. Repeated rows are encoded alike. An empty table gives an
    empty result; other columns are ignored.
    """
    def encode(batches):
        codec = PieceCodec(model_path)
        for batch in batches:
            for some in portions(batch):
                pieces = codec.encode(some["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].astype("Int64"), "n_pieces": [len(p) for p in pieces], "pieces": pieces,
                    "restored": [codec.decode(p) == t for p, t in zip(pieces, some["text"], strict=True)]})

    docs = texts_of(docs, id_col, text_col)
    return docs.mapInPandas(encode, "doc_id long, n_pieces long, pieces array<int>, restored boolean")
