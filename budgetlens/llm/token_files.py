"""Token ids of a corpus as flat binary files.

Documents are encoded in ascending id order. Each partition writes

* ``<name>.tokens``: the ids of its documents, unsigned little-endian integers
  of 2 bytes if the vocabulary fits in them, else of 4;
* ``<name>.offsets``: 64-bit document offsets into that file, one more than
  documents, followed by the 64-bit document ids.

A manifest table lists the files in order with each file's base: the number of
ids in all files before it, a prefix sum over the files. A document's place in
the corpus is its file's base plus its offset. A task that runs twice writes
under another name, and the manifest knows only the attempt that succeeded.
"""

from __future__ import annotations

import os
import re
import uuid
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.llm.common import materialize, portions, texts_of
from budgetlens.session import checkpoint_dir

#: Characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A Latin word up to the mark, digit or white space after it. Without the mark, fewer pieces differ.
WORD = f" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]++(?=[!-@\\[-`{{-~{WHITE}]|\\Z)"
#: A byte-level tokenizer never joins text across these pieces.
PIECE = re.compile(f"{WORD}| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
BLANK = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{WHITE}]", c))
#: A piece of letters alone, which a byte-level tokenizer hands to its merge model as it is.
LETTERS = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
#: Pieces whose ids a worker remembers.
CACHE_PIECES = 800_000
#: Stands for a missing document id in an offsets file.
NO_ID = np.iinfo(np.int64).min
#: Bytes of ids that a reading task hands over at a time.
READ_BYTES = 8 << 20


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    Without ``special_tokens``, their strings in a text are text like any other.
    """

    def __init__(self, tokenizer_path: str, dtype: str, special_tokens: bool = True, remembered: int = CACHE_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.dtype = dtype
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content for t in added if special_tokens]
        # Byte-level characters of the bytes that letters and blanks have.
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.characters = {b: split.pre_tokenize_str(chr(b))[0][0] for b in (32, *range(65, 91), *range(97, 123))}
        for c in map(chr, range(0xC0, 0x100)):
            self.characters.update(zip(c.encode(), split.pre_tokenize_str(c)[0][0], strict=True))
        self.direct = (self.tokenizer.normalizer is None
                       and isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
                       and not any(LETTERS.fullmatch(t.content) for t in added))
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """Ids of pieces without white space inside, encoded in one text with a line end after each."""
        end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        ids = np.frombuffer(self._ids(["\n".join(words) + "\n"])[0], self.dtype)
        cuts = np.flatnonzero(ids == end[0])
        if len(end) != 1 or len(cuts) != len(words):
            return self._ids(words)
        size, packed = ids.itemsize, ids.tobytes()
        ends = (cuts * size).tolist()
        return [packed[a:b] for a, b in zip([0, *[e + size for e in ends[:-1]]], ends, strict=True)]

    def _ids_of_letters(self, words: list[str]) -> list[bytes]:
        """Ids of pieces of letters, from the merge model itself, which saves splitting them again."""
        model, characters = self.tokenizer.model, self.characters
        blank = characters[32]
        ids = [[t.id for t in model.tokenize(w.replace(" ", blank) if w.isascii()
                                             else w.encode().decode("latin-1").translate(characters))] for w in words]
        packed = np.fromiter(chain.from_iterable(ids), self.dtype).tobytes()
        ends = (np.cumsum([len(x) for x in ids]) * np.dtype(self.dtype).itemsize).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed integers."""
        pieces = [PIECE.findall(t) for t in texts]
        met = set(chain.from_iterable(pieces))
        known = self.known
        if len(known) > self.remembered:  # Frequent pieces are in these texts too.
            known = self.known = {p: known[p] for p in met if p in known}
        new = met.difference(known)
        letters = [p for p in new if LETTERS.fullmatch(p)] if self.direct else []
        if letters:
            known.update(zip(letters, self._ids_of_letters(letters), strict=True))
            new.difference_update(letters)
        words = [p for p in new if p[-1] not in BLANK]
        if words:
            known.update(zip(words, self._ids_of_words(words), strict=True))
        blank = [p for p in new if p[-1] in BLANK]
        known.update(zip(blank, self._ids(blank), strict=True))
        out = [b"".join(map(known.__getitem__, found)) for found in pieces]
        for i, text in enumerate(texts):
            if any(s in text for s in self.special):
                out[i] = self._ids([text])[0]
        return out


def worker_encoder(tokenizer_path: str, dtype: str, special_tokens: bool = True,
                   remembered: int = CACHE_PIECES) -> PieceEncoder:
    """The encoder of this worker process, with the pieces that its earlier tasks have met.

    This module is sent to workers with each task, so what should outlast a task is kept
    in one that they import themselves.
    """
    import tokenizers

    encoders = vars(tokenizers).setdefault("budgetlens_encoders", {})
    key = tokenizer_path, dtype, special_tokens, remembered
    if key not in encoders:
        encoders[key] = PieceEncoder(*key)
    return encoders[key]


def _open(folder: str):
    """File system and path of a shared folder; local files are memory-mapped."""
    from pyarrow import fs

    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` into token files below ``folder`` and return the manifest.

    ``end_id`` follows each document. The manifest has one row per file:
    ``part, name, folder, width, documents, tokens, base``. A null text counts
    as empty and gives the end id alone. Documents without an id come first;
    documents with equal ids follow each other, ordered by a hash of the text.
    An empty table gives an empty manifest; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = folder or os.path.join(checkpoint_dir(spark), "token-files", uuid.uuid4().hex)

    def write(batches):
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        width = 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else 4
        encoder = worker_encoder(tokenizer_path, f"<u{width}")
        end = np.array([end_id], f"<u{width}").tobytes()
        system, path = _open(folder)
        part, name, out = TaskContext.get().partitionId(), uuid.uuid4().hex, None
        ids, sizes = [], []
        for batch in batches:
            for some in portions(batch):
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}.tokens")
                packed = [p + end for p in encoder.encode(some["text"].tolist())]
                out.write(b"".join(packed))
                ids.append(some["doc_id"].fillna(NO_ID).to_numpy("<i8"))
                sizes.append(np.fromiter(map(len, packed), "<i8", len(packed)) // width)
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype("<i8")
        with system.open_output_stream(f"{path}/{name}.offsets") as side:
            side.write(offsets.tobytes() + np.concatenate(ids).tobytes())
        yield pd.DataFrame({"part": [part], "name": [name], "folder": [folder], "width": [width],
                            "documents": [len(offsets) - 1], "tokens": [int(offsets[-1])]})

    texts = texts_of(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    files = materialize(
        texts.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
        .mapInPandas(write, "part int, name string, folder string, width int, documents long, tokens long"),
        "token-manifest")
    # One row per file, so the running sum is over a short table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, tokens``.

    ``start`` counts the ids of all documents before it, and ``tokens`` holds
    the document's own as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for f in batch.itertuples():
                system, path = _open(f.folder)
                with system.open_input_file(f"{path}/{f.name}.offsets") as side:
                    numbers = np.frombuffer(side.read(), "<i8")
                offsets, ids = numbers[:f.documents + 1], numbers[f.documents + 1:]
                with system.open_input_file(f"{path}/{f.name}.tokens") as tokens:
                    lo = 0
                    while lo < f.documents:
                        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + READ_BYTES // 4)) - 1)
                        raw = tokens.read_at(int(offsets[hi] - offsets[lo]) * f.width, int(offsets[lo]) * f.width)
                        wide = np.frombuffer(raw, f"<u{f.width}").astype("<u4")
                        cuts = offsets[lo:hi + 1] - offsets[lo]
                        doc = pd.Series(ids[lo:hi], dtype="Int64")
                        yield pd.DataFrame({
                            "doc_id": doc.mask(doc == NO_ID), "start": f.base + offsets[lo:hi],
                            "n_tokens": np.diff(cuts),
                            "tokens": [wide[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]})
                        lo = hi

    # A short list of files: a task for each.
    files = manifest.repartition(max(1, manifest.count()), "part")
    return files.mapInPandas(read, "doc_id long, start long, n_tokens long, tokens binary")
