"""Encoding texts into the pieces of a SentencePiece model that was built by merging (BPE), and back.

Merging gives every prefix of a word one last piece. An Aho-Corasick automaton over the
pieces finds all that end at a position; following its output links, one pass takes the
one that can stand behind the last piece of the prefix before it. Scores of such a model
are ranks of merges and can't be added up, so the pass compares no sums.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from parity.llm.batches import in_slices

BLANK = "▁"
_CHUNK = re.compile(" +[^ ]*|[^ ]+")
REMEMBERED = 500_000


class Remembered(dict):
    """Results by argument, computed when first asked for."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.compute(key)
        return found


class Vocabulary:
    """The pieces of one model. Pieces may hold blanks only in front, so chunks that begin at blanks stand alone."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(processor.get_piece_size())
        self.pieces = [processor.id_to_piece(i) for i in numbers]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in numbers if processor.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model needs a piece for every byte, so that any text can be restored")
        self.lengths = [len(p) for p in self.pieces]
        self.written = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for byte, i in self.bytes.items():
            self.written[i] = bytes([byte])
        self.sizes = np.array([len(w) for w in self.written])
        self.automaton = ahocorasick.Automaton()
        self.scores = {}
        for i in numbers:
            if processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                continue
            if BLANK in self.pieces[i].lstrip(BLANK):
                raise ValueError("pieces with a blank inside are not supported")
            self.scores[self.pieces[i]] = processor.get_score(i)
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), i))
        self.automaton.make_automaton()
        self.together = Remembered(self._together)
        self.known = Remembered(self._encoded)

    def merge(self, text: str) -> list[str]:
        """The pieces that merging gives: the best-scored neighbours first, then those further left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _together(self, pair: tuple[int, int]) -> bool:
        """Whether merging leaves two neighbours as they are."""
        a, b = self.pieces[pair[0]], self.pieces[pair[1]]
        return self.merge(a + b) == [a, b]

    def _encoded(self, chunk: str) -> list[int]:
        """The pieces of one chunk; characters in no piece become bytes, and so does a blank sign of the text itself."""
        first, *others = chunk.split(BLANK)
        out = self.encode_chunk(first.replace(" ", BLANK))
        for part in others:
            out += [*(self.bytes[b] for b in BLANK.encode()), *self.encode_chunk(part.replace(" ", BLANK))]
        return out

    def encode_chunk(self, chunk: str) -> list[int]:
        # The last piece of each prefix; none at the start and behind an unknown character.
        last = [-1] * (len(chunk) + 1)
        together = self.together
        for at, (length, piece) in self.automaton.iter(chunk):
            if last[at + 1] < 0:
                before = last[at + 1 - length]
                if before < 0 or together[before, piece]:
                    last[at + 1] = piece
        found, at = [], len(chunk)
        while at:
            piece = last[at]
            if piece < 0:
                found += [self.bytes[b] for b in reversed(chunk[at - 1].encode())]
                at -= 1
            else:
                found.append(piece)
                at -= self.lengths[piece]
        found.reverse()
        return found

    def encode(self, texts: pa.Array) -> pa.Array:
        flat, ends = array("i"), [0]
        for text in texts.to_pylist():
            if text:
                flat.extend(chain.from_iterable(map(self.known.__getitem__, _CHUNK.findall(" " + text))))
            ends.append(len(flat))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)), mask=texts.is_null())

    def decode(self, lists: pa.Array) -> pa.Array:
        pieces = lists.flatten().to_numpy()
        data = b"".join(map(self.written.__getitem__, pieces.tolist()))
        sizes = np.append(0, np.cumsum(self.sizes[pieces]))
        ends = sizes[np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))].tolist()
        # The blank in front of every text is the encoder's own.
        texts = [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _with_column(df: DataFrame, source: str, to: str, kind: str, model: str, method: str) -> DataFrame:
    with open(model, "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    df = df.drop(to) if to != source else df
    at = df.columns.index(source)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = getattr(_vocabulary(shared.value), method)(batch.column(at))
        return pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, to])

    return df.mapInArrow(in_slices(work), df.selectExpr("*", f"cast(null as {kind}) as `{to}`").schema)


def encode_texts(docs: DataFrame, model: str, text: str = "text", to: str = "pieces") -> DataFrame:
    """``docs`` with the numbers of each whole text's pieces; null for a null text, none for an empty one.

    ``model`` is a file that the program submitting the job can open. A column named ``to`` is replaced.
    """
    return _with_column(docs, text, to, "array<int>", model, "encode")


def decode_pieces(docs: DataFrame, model: str, pieces: str = "pieces", to: str = "decoded") -> DataFrame:
    """``docs`` with the text that the pieces stand for; null where they are null."""
    return _with_column(docs, pieces, to, "string", model, "decode")
