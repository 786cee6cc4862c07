"""Encode texts into the pieces of a SentencePiece model, and back.

Spaces belong to the word after them, and no piece spans two words, so each
distinct word is encoded once. Sorted words share prefixes like the branches
of a trie: walking them in order, the best scores up to the common prefix with
the word before are still valid, and only the rest is worked out.

A word gets the pieces with the highest total score (Viterbi). Characters
without a piece become the pieces of their UTF-8 bytes, so every text comes
back exactly.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text import whole_text, with_computed

MODEL_FILE = "piece_bpe_32k.model"
# Spaces with the word after them; line breaks alone, as no piece holds one.
UNITS = re.compile(r" +[^ \n]*|[^ \n]+|\n")
# Encoded words a task remembers for the texts to come.
REMEMBERED_WORDS = 200_000


class Vocabulary(NamedTuple):
    """Pieces by text (id, score), the ids of the 256 byte pieces, and every id's bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    contents: list[bytes]


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default the one in the folder ``TOKENIZER_DIR`` names."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, contents = {}, [], []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids.append(i)
            contents.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            contents.append(b"")
        else:
            text = piece.replace("▁", " ")
            pieces[text] = i, model.get_score(i)
            contents.append(text.encode())
    if all(score == int(score) for _, score in pieces.values()):
        # A BPE model ranks its pieces. The logarithm of a rank stands for that of a frequency.
        pieces = {text: (i, -math.log(1 - score)) for text, (i, score) in pieces.items()}
    return Vocabulary(pieces, byte_ids, contents)


class Encoder:
    """Best pieces of words, remembering the words seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._bytes = vocabulary.byte_ids
        self._penalty = min(score for _, score in vocabulary.pieces.values()) - 10
        self._known: dict[str, list[int]] = {}
        # A node is [next nodes by character, piece id or None, score].
        self._root: list = [{}, None, 0.0]
        for text, (piece, score) in vocabulary.pieces.items():
            node = self._root
            for char in text:
                node = node[0].setdefault(char, [{}, None, 0.0])
            node[1:] = piece, score

    def learn_words(self, words: Iterable[str]) -> None:
        """Encode all words not yet known, in sorted order."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        root, known = self._root, self._known
        before = ""
        # Per prefix length: best score, last piece (start, ids), and pieces begun but not ended (start, node).
        best, last, open_ = [0.0], [(0, [])], [[]]
        for word in sorted(set(words) - known.keys()):
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1:], last[shared + 1:], open_[shared + 1:]
            for end in range(shared, len(word)):
                char = word[end]
                top, choice, going = None, None, []
                for start, node in (*open_[end], (end, root)):
                    node = node[0].get(char)
                    if node is not None:
                        going.append((start, node))
                        if node[1] is not None and (top is None or best[start] + node[2] > top):
                            top, choice = best[start] + node[2], (start, (node[1],))
                if top is None:
                    raw = char.encode("utf-8", "surrogatepass")
                    top, choice = best[end] + self._penalty * len(raw), (end, tuple(self._bytes[b] for b in raw))
                best.append(top)
                last.append(choice)
                open_.append(going)
            pieces, at = [], len(word)
            while at:
                at, ids = last[at]
                pieces.append(ids)
            known[word] = list(chain.from_iterable(reversed(pieces)))
            before = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        units = [UNITS.findall(" " + t) if t else [] for t in texts]
        self.learn_words(chain.from_iterable(units))
        return [np.fromiter(chain.from_iterable(map(self._known.__getitem__, u)), np.int32) for u in units]


def decode(vocabulary: Vocabulary, ids: Iterable[int]) -> str:
    """The text that was encoded into ``ids``."""
    return b"".join(map(vocabulary.contents.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with its ``text`` replaced by piece ids, ``pieces``. A null or empty text has none."""
    def prepare():
        encoder = Encoder(vocabulary)

        def encode(_, texts: list[str]) -> list:
            ids = encoder.encode(texts)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, np.int32))]

        return encode

    return with_computed(docs.withColumn("text", whole_text()), "pieces array<int>", prepare)


def decoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``text`` restored from ``pieces``, which stay."""
    @F.pandas_udf("string")
    def restore(pieces):
        return pieces.map(lambda ids: decode(vocabulary, ids.tolist()))

    return docs.withColumn("text", restore("pieces"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with a digest of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = load_vocabulary()
    return decoded(encoded(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))
