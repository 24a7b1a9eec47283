"""Best-fit packing of documents into token sequences of a fixed length.

Documents are tokenised and cut only where they exceed a whole sequence. The pieces are dealt
evenly over lots, and each lot is packed by best fit in decreasing order of length. A lower
bound from dual feasible functions tells for every lot whether fewer sequences could do. A
lot that misses its bound gives back all its pieces, any other lot only its emptiest
sequence; what is given back is dealt anew over fewer lots and packed again.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodeloom.llm.tables import written
from nodeloom.session import read_table

SEQUENCE_LENGTH = 2048
LOT_TOKENS = 8_000_000
LOT_PIECES = 200_000
MAX_ROUNDS = 4

_CHUNK = 1 << 20
_KNOWN_WORDS = 350_000
_KNOWN_PARTS = 200_000
# Below this code point, composed characters stay as they are under Unicode's NFC.
_LATIN_END = 0x250
# Information separators: white space to Python, but not to the tokenizer.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _WordIds(dict):
    """Token ids of words as bytes, found when a word is first asked for.

    Words of plain Latin letters are split by the tokenizer's own pattern and only the byte-pair
    merges are left to its model, which is quicker than the whole way for each word.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers
        self._tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self._parts = regex.compile(steps[0]["pattern"]["Regex"]).findall
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(_LATIN_END)}
        self._known_parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        # Some Latin capitals have small letters beyond the table, such as U+0130 and U+018F.
        lower = word.lower()
        if ord(max(word)) < _LATIN_END and ord(max(lower)) < _LATIN_END and "<|" not in word:
            found = b"".join([self._part_ids(p) for p in self._parts(lower)])
        else:
            found = self.whole(word)
        self[word] = found
        return found

    def _part_ids(self, part: str) -> bytes:
        found = self._known_parts.get(part)
        if found is None:
            if len(self._known_parts) >= _KNOWN_PARTS:
                self._known_parts.clear()
            tokens = self._tokenizer.model.tokenize(part.translate(self._as_bytes))
            found = np.array([t.id for t in tokens], np.uint32).tobytes()
            self._known_parts[part] = found
        return found

    def whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids,
                        np.uint32).tobytes()


class WordTokenizer:
    """Token ids of texts for a tokenizer that lower-cases, drops white space, splits by a
    pattern and merges byte pairs within the parts.

    Each different word is tokenised once and kept, up to a fixed number of words.
    """

    def __init__(self, definition: str):
        self._words = _WordIds(definition)

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._chunk_ids, _chunks(text))), np.uint32)

    def _chunk_ids(self, text: str) -> bytes:
        if any(c in text for c in _SEPARATORS):
            return self._words.whole(text)
        if len(self._words) > _KNOWN_WORDS:
            self._words.clear()
        return b"".join(map(self._words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker; its known words serve all tasks that run here."""
    return WordTokenizer(definition)


def _chunks(text: str) -> Iterator[str]:
    """The text in parts of about a million characters, cut before white space."""
    at = 0
    while at < len(text):
        end = at + _CHUNK
        while end < len(text) and not text[end].isspace():
            end += 1
        yield text[at:end]
        at = end


def token_pieces(docs: DataFrame, tokenizer_path: str,
                 sequence_length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Token ids of each document, closed by id 0 and cut into pieces of at most
    ``sequence_length``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and,
    ``with_ids``, ``ids``. A null or empty text is one piece that holds only the closing id.
    Repeated rows are documents of their own; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _worker_tokenizer(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(0))
                for start in range(0, len(ids), sequence_length):
                    part = ids[start:start + sequence_length]
                    rows.append((doc_id, start // sequence_length, start, len(part),
                                 zlib.crc32(part.tobytes()), part if with_ids else None))
                held += len(ids) if with_ids else 0
                if held > _CHUNK:
                    yield _piece_batch(rows, with_ids)
                    rows, held = [], 0
            if rows:
                yield _piece_batch(rows, with_ids)

    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def _piece_batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    width = 6 if with_ids else 5
    columns = list(zip(*rows))[:width]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names[:width])


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    Two families of dual feasible functions are tried. One counts lengths above
    ``capacity - cut`` as whole sequences and ignores those below ``cut``; the other rounds
    lengths down to multiples of ``capacity / k``.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    cut = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - cut + 1]
    between = tokens[capacity - cut + 1] - tokens[cut]
    best = int(np.max(large - (-between // capacity)))
    sizes = np.arange(capacity + 1)
    for k in range(2, 20):
        exact = (k + 1) * sizes % capacity == 0
        share = np.where(exact, sizes * k, (k + 1) * sizes // capacity * capacity)
        best = max(best, int(-(-int(np.sum(count * share)) // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence number and place in it for each length, and the room left in each sequence."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    left: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r places left
    for row in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[row])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target = capacity, len(left)
            left.append(capacity)
        sequence[row], offset[row] = target, capacity - room
        left[target] = room - length
        if room > length:
            with_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return sequence, offset, left


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to
    ``sequence_length``, using few sequences.

    Offsets within a sequence are gapless from 0. Other columns are kept as they are; columns
    named ``sequence_id`` or ``offset`` are replaced. An empty table gives an empty table.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    todo, done = pieces, []
    for round_number in range(MAX_ROUNDS):
        rows, tokens = todo.agg(F.count("*"), F.sum("length")).first()
        lots = max(1, -(-(tokens or 0) // LOT_TOKENS), -(-rows // LOT_PIECES))
        packed = written(_pack_lots(todo, lots, round_number, sequence_length), "packed")
        if round_number:
            before, after = (t.agg(F.count_distinct("sequence_id")).first()[0]
                             for t in (returned, packed))
            if after >= before:
                done.append(returned)
                break
        if lots == 1 or round_number == MAX_ROUNDS - 1:
            done.append(packed)
            break
        done.append(packed.filter(~F.col("given_back")))
        returned = packed.filter("given_back")
        todo = returned.select(pieces.columns)
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select(*pieces.columns, "sequence_id", "offset")


def _pack_lots(pieces: DataFrame, lots: int, round_number: int, capacity: int) -> DataFrame:
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [frame for frame in frames if len(frame)]
        if not parts:
            return
        lot = pd.concat(parts, ignore_index=True)
        lengths = lot["length"].to_numpy(np.int64)
        sequence, offset, left = best_fit_decreasing(lengths, capacity)
        tight = len(left) == fewest_sequences(lengths, capacity)
        first_id = (round_number << 56) + (TaskContext.get().partitionId() << 28)
        lot["sequence_id"] = sequence + first_id
        lot["offset"] = offset
        lot["given_back"] = sequence == int(np.argmax(left)) if tight else True
        yield lot

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset"), F.lit(True).alias("given_back")).schema
    return pieces.repartition(lots).mapInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str,
                   sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece of each document goes; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(token_pieces(docs, tokenizer_path, sequence_length), sequence_length)


def sequences(docs: DataFrame, tokenizer_path: str,
              sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and the ``doc_ids`` in order."""
    packed = pack_pieces(token_pieces(docs, tokenizer_path, sequence_length, with_ids=True),
                         sequence_length)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_document_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
