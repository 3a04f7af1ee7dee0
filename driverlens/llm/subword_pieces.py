"""Encode and decode texts with a SentencePiece byte-pair model, in time linear in the length of a text.

Of all pieces that end at some place of a text, exactly one can be the last of
the text up to there: the one that merging would not join to, or split for, the
piece before it.  So a table of one piece per place, filled from left to right,
holds the encoding of every prefix, and the ids are read from it backwards.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from driverlens.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
_NO_PIECE = -1  # a character that no piece holds
_NEVER = float("-inf")  # the score of neighbours that make no piece
_SHORT = 64  # segments up to this length are worth remembering
_REMEMBERED = 1 << 17
_ROWS = 500  # rows converted at a time
# Ways to cut a text, the finest first: spaces with a run of letters or of other characters; spaces with a word.
_SEGMENTS = (
    re.compile(f"{SPACE}*(?:[^\\W\\d_²]+|(?:[\\d_²]|[^\\w{SPACE}])+)|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
)
codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceEnds:
    """Automaton over the characters of a text; each state knows the pieces that end there, the longest first."""

    def __init__(self, pieces: dict[str, int]):
        self.following, self._shorter, self.ending = [{}], [0], [()]
        for piece, number in pieces.items():
            state = 0
            for char in piece:
                if char not in self.following[state]:
                    self.following[state][char] = len(self.following)
                    self.following.append({})
                    self._shorter.append(0)
                    self.ending.append(())
                state = self.following[state][char]
            self.ending[state] = ((number, len(piece)),)
        level = list(self.following[0].values())
        while level:  # shorter pieces first: a state also ends what its longest proper suffix ends
            for state in level:
                for char, longer in self.following[state].items():
                    self._shorter[longer] = self.follow(self._shorter[state], char)
                    self.ending[longer] += self.ending[self._shorter[longer]]
            level = [longer for state in level for longer in self.following[state].values()]

    def follow(self, state: int, char: str) -> int:
        while char not in self.following[state]:
            if not state:
                return 0
            state = self._shorter[state]
        return self.following[state][char]


class Followers(dict):
    """For one piece: which pieces can stand behind it.  Each is tested when first asked for."""

    __slots__ = ("codec", "piece")

    def __init__(self, piece: str, codec: PieceCodec):
        self.piece, self.codec = piece, codec

    def __missing__(self, number: int) -> bool:
        self[number] = self.codec.compatible(self.piece, self.codec.pieces[number])
        return self[number]


class Anything:
    """Stands for the start of a text or a character without a piece: merging never crosses it."""

    def __getitem__(self, number: int) -> bool:
        return True


_ANYTHING = Anything()


class PieceCodec:
    """Encoder and decoder of one model file (byte-pair merges, text taken as it is, bytes for unknown characters).

    Ids and decoded texts equal those of the ``sentencepiece`` library, which
    only reads the vocabulary here.  Build one per process; it is not pickled.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" Ａ  é ") != f"{SPACE * 2}Ａ{SPACE * 2}é{SPACE}":
            raise ValueError("the model changes texts before it splits them; only models that keep them are supported")
        self.begin, self.end = library.bos_id(), library.eos_id()
        ids = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in ids]
        self.hidden = [i for i in ids if library.is_control(i)]
        self._packed = [i.to_bytes(4, "little") for i in ids]
        self._surfaces = [b"" if i in self.hidden else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self._bytes = {}
        for i in ids:
            if library.is_byte(i):
                value = int(self.pieces[i][1:-1], 16)
                self._surfaces[i], self._bytes[value] = bytes([value]), i
        self._surfaces[library.unk_id()] = " ⁇ ".encode()
        plain = [i for i in ids if not (i in self.hidden or library.is_byte(i) or library.is_unknown(i))]
        self._score = {self.pieces[i]: library.get_score(i) for i in plain}
        self._segments = next((x for x in _SEGMENTS if all(map(x.fullmatch, self._score))), None)
        if not self._segments:
            raise ValueError("the model has pieces that reach over the end of a word")
        # merging never makes the others
        self._ends = PieceEnds({p: i for i in plain if self._merged(p := self.pieces[i]) == [p]})
        self._followers = [Followers(piece, self) for piece in self.pieces]
        self._short_segment = lru_cache(_REMEMBERED)(self._segment)

    def _merged(self, text: str) -> list[str]:
        """What the merges make of a short text: the best-scored neighbours first, the leftmost of equals."""
        score, parts = self._score.get, list(text)
        joined = [score(a + b, _NEVER) for a, b in pairwise(parts)]
        while joined and (best := max(joined)) != _NEVER:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], _NEVER)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces can stand side by side, that is, merging leaves the border between them."""
        return self._merged(left + right) == [left, right]

    def _segment(self, text: str) -> bytes:
        following, ending, followers = self._ends.following, self._ends.ending, self._followers
        last = [(_NO_PIECE, 1)]  # the last piece of every prefix and its length, the empty prefix first
        after, state = [_ANYTHING], 0  # what can follow every prefix
        for end, char in enumerate(text, 1):
            state = following[state].get(char) or self._ends.follow(state, char)
            for found in ending[state]:
                if after[end - found[1]][found[0]]:
                    last.append(found)
                    after.append(followers[found[0]])
                    break
            else:
                last.append((_NO_PIECE, 1))
                after.append(_ANYTHING)
        ids, end = [], len(text)
        while end:
            piece, length = last[end]
            if piece == _NO_PIECE:
                ids.append(b"".join(self._packed[self._bytes[b]] for b in text[end - 1].encode()))
            else:
                ids.append(self._packed[piece])
            end -= length
        return b"".join(reversed(ids))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` between the begin and end ids, as little-endian unsigned 32-bit integers.

        Null is taken as an empty text, which has only those two ids.
        """
        parts = [self._packed[self.begin]]
        if text:
            # no piece reaches from one segment into the next, so merging treats each by itself
            for segment in self._segments.findall(SPACE + text.replace(" ", SPACE)):
                parts.append(self._short_segment(segment) if len(segment) <= _SHORT else self._segment(segment))
        parts.append(self._packed[self.end])
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD each."""
        numbers = np.frombuffer(ids, "<u4")
        hidden = np.isin(numbers, self.hidden)
        # bytes on both sides of a hidden id make no character together
        parts = np.split(numbers, np.flatnonzero(hidden)) if hidden[1:-1].any() else [numbers]
        surfaces = self._surfaces.__getitem__
        text = "".join(b"".join(map(surfaces, part.tolist())).decode("utf-8", "each_byte") for part in parts)
        first = numbers[np.argmin(hidden)] if len(numbers) else self.begin
        return text[1:] if self.pieces[first].startswith(SPACE) else text


@lru_cache(2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _converted(rows: DataFrame, source: str, model_path: str, steps: list[tuple]) -> DataFrame:
    """``rows`` with a new column for each step ``(name, type, conversion)``, made from the value of the step before."""
    spark = rows.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as file:  # below a megabyte
        model = spark.sparkContext.broadcast(file.read())
    made = StructType([StructField(name, kind) for name, kind, _ in steps])
    replaced = {name.lower() for name in made.names}
    kept = [i for i, name in enumerate(rows.columns) if name.lower() not in replaced]
    read = [name.lower() for name in rows.columns].index(source.lower())
    schema = StructType([rows.schema[i] for i in kept] + made.fields)
    names = schema.names

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                values, columns = part.column(read).to_pylist(), [part.column(i) for i in kept]
                for _, kind, step in steps:
                    values = [step(codec, value) for value in values]
                    columns.append(pa.array(values, pa.binary() if isinstance(kind, BinaryType) else pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(convert, schema)


def _decoded(codec: PieceCodec, ids: bytes | None) -> str | None:
    return None if ids is None else codec.decode(ids)


def encode_texts(
    docs: DataFrame, model_path: str, text: str = "text", into: str = "ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with column ``into``: the ids of each whole text as little-endian unsigned 32-bit integers.

    With ``decoded``, a column of that name gets the text that the ids stand
    for, in the same pass.  Null and empty texts have the begin and end ids
    only.  Work and memory grow with the length of a text, not faster.
    Repeated rows are encoded alike and other columns pass through; columns
    that already have a new column's name are replaced.
    """
    back = [(decoded, StringType(), _decoded)] if decoded else []
    return _converted(docs, text, model_path, [(into, BinaryType(), PieceCodec.encode), *back])


def decode_ids(rows: DataFrame, model_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``rows`` with column ``into``: the text of each row's ids, which are packed as by ``encode_texts``.  Null stays null."""
    return _converted(rows, ids, model_path, [(into, StringType(), _decoded)])


def piece_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids, and hashes of the ids and of the text decoded from them.

    ``tokenizer_dir`` holds the model file; by default it is the folder named by ``TOKENIZER_DIR``.
    """
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model_path, decoded="decoded").select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
