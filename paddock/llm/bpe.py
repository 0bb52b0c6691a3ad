"""Byte-level BPE encoding and decoding.

The merges are compiled into a finite-state transducer that reads bytes and writes
tokens. A sequence of tokens is the BPE encoding of its bytes exactly when every two
neighbours are: encoding their joined bytes gives the same two tokens. So the transducer
follows every token that may have begun so far and still fits the one before it. At each
byte exactly one of them can end, which is the last token of the text read so far, and
the tokens on which all others agree are final. No token is longer than the longest in
the vocabulary, which bounds how far it looks ahead.

Its states are built only when an input first reaches them, and kept for the next one.
Words repeat, so their tokens are remembered too. The oldest of it is dropped when full, so they stay bounded on any input.

Decoding is a stream: token bytes go through an incremental UTF-8 decoder, which carries
a character cut in half from one block of tokens to the next.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import threading
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import small_batches

# How the text is split before the merges apply; pieces are encoded on their own.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Letters and digits that are newer than Unicode 16, which the vocabulary goes by: symbols to it.
NEWER_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_STATES = 200_000
PAIR_SLOTS = 262_139  # a prime number
MAX_WORDS = 160_000
MAX_WORD_LENGTH = 64  # longer ones are not worth remembering
PUNCTUATION = ".,;:!?"
DECODE_BLOCK = 65_536  # tokens
ENCODE_BLOCK = 65_536  # bytes of one piece after which final tokens are written out
ROWS_PER_BATCH = 256
KEEP_SECONDS = 3.0

# How numbers are packed.
START_BITS, STATE_BITS = 24, 40
START_MASK, STATE_MASK = (1 << START_BITS) - 1, (1 << STATE_BITS) - 1

def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with one ``base64 rank`` pair per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens of a short byte string by joining its best-ranked neighbours."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank == len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


class Transducer:
    """The merges as a transducer whose states are built on demand.

    A state is a multiple of 256, so that adding a byte gives the key of a move. It stands
    for the tokens that may have begun: of each the token before it and its bytes so far,
    packed into one number.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.starts = [b"", *{token[:i] for token in ranks for i in range(1, len(token))}]
        self.numbers = {start: number for number, start in enumerate(self.starts)}
        self.fits = array("q", bytes(8 * PAIR_SLOTS))
        self._reset()

    def _reset(self) -> None:
        first = array("q", [-1 << START_BITS]).tobytes()
        self.begun = [first]  # of every state
        self.states = {first: 0}
        self.moves: dict[int, int] = {}  # state + byte to next state and the token that ends there

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side."""
        if left < 0:
            return True
        pair = (left + 1) << 31 | right
        slot = pair % PAIR_SLOTS
        known = self.fits[slot]
        if known >> 1 != pair:  # a slot holds the last pair that fell into it
            fit = merge(self.tokens[left] + self.tokens[right], self.ranks) == [left, right]
            self.fits[slot] = known = pair << 1 | fit
        return bool(known & 1)

    def _step(self, state: int, byte: int) -> int:
        """Next state, and above its bits the token that ends with this byte."""
        following = array("q")
        ended = -1
        last = bytes((byte,))
        for packed in array("q", self.begun[state >> 8]):
            before = packed >> START_BITS
            begun = self.starts[packed & START_MASK] + last
            if ended < 0:
                token = self.ranks.get(begun)
                if token is not None and self._neighbours(before, token):
                    ended = token
            number = self.numbers.get(begun)
            if number is not None:
                following.append(before << START_BITS | number)
        following.append(ended << START_BITS)
        key = following.tobytes()
        reached = self.states.get(key)
        if reached is None:
            reached = self.states[key] = len(self.begun) << 8
            self.begun.append(key)
        self.moves[state + byte] = move = ended << STATE_BITS | reached
        return move

    def _final(self, state: int, ended: list[int]) -> int:
        """Where the paths of all tokens still begun part; what is before it is final."""
        if len(ended) < ENCODE_BLOCK:
            return len(ended)  # the input ends here, and so do all tokens
        starts = {len(ended) - len(self.starts[packed & START_MASK]) for packed in array("q", self.begun[state >> 8])}
        while len(starts) > 1:
            furthest = max(starts)
            starts.remove(furthest)
            starts.add(furthest - self.lengths[ended[furthest - 1]])
        return starts.pop()

    def _path(self, ended: list[int], end: int) -> list[int]:
        """Tokens up to a border, read backwards from the one that ends there."""
        out = []
        while end:
            out.append(ended[end - 1])
            end -= self.lengths[out[-1]]
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Tokens of one piece."""
        if len(self.begun) > MAX_STATES:
            self._reset()
        out: list[int] = []
        ended: list[int] = []  # token that ends at each byte not yet written out
        end = ended.append
        known = self.moves.get
        state = 0
        for start in range(0, len(data), ENCODE_BLOCK):
            for byte in data[start:start + ENCODE_BLOCK]:
                move = known(state + byte)
                if move is None:
                    move = self._step(state, byte)
                state = move & STATE_MASK
                end(move >> STATE_BITS)
            final = self._final(state, ended)
            out += self._path(ended, final)
            del ended[:final]
        return out + self._path(ended, len(ended)) if ended else out


class Words(dict):
    """Stretch of text between two spaces to its tokens, encoded on first use.

    No piece of the split text reaches over a single space between two visible
    characters, so such a stretch, with the space before it, is encoded on its own.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.marks = {mark: encode(mark) for mark in PUNCTUATION}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise SpaceRun
        if word[-1] in PUNCTUATION and word[-2:-1].isalpha():  # always a piece of its own
            return self[word[:-1]] + self.marks[word[-1]]
        tokens = self.encode(" " + word)
        if len(word) <= MAX_WORD_LENGTH:
            if len(self) >= MAX_WORDS:
                for old in list(islice(self, MAX_WORDS // 2)):
                    del self[old]
            self[word] = tokens
        return tokens


class SpaceRun(Exception):
    """White space next to a space: its split depends on what surrounds it."""


def _as_symbols() -> dict[int, str]:
    """Translation of newer letters into a symbol, to split a text as if they were one."""
    ranges = [[int(end, 16) for end in part.split("-")] for part in NEWER_LETTERS.split()]
    return {code: "\ufffd" for ends in ranges for code in range(ends[0], ends[-1] + 1)}


class Tokenizer:
    """Encoder and decoder for one vocabulary and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(ranks)
        self.pattern = regex.compile(pattern)
        self.symbols = _as_symbols()
        self.words = Words(self._encode_pieces)

    def split(self, text: str) -> list[str]:
        if text.isascii() or (plain := text.translate(self.symbols)) == text:
            return self.pattern.findall(text)
        return [text[piece.start():piece.end()] for piece in self.pattern.finditer(plain)]

    def _encode_pieces(self, text: str) -> bytes:
        encode = self.transducer.encode
        if text[1:].isalpha() and text[0] == " ":  # one piece, as most words are
            return array("i", encode(text.encode())).tobytes()
        return array("i", chain.from_iterable(encode(piece.encode()) for piece in self.split(text))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise SpaceRun
            ids = self._encode_pieces(first) + b"".join(map(self.words.__getitem__, words))
        except SpaceRun:
            ids = self._encode_pieces(text)
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of the tokens, block by block; bytes that are no UTF-8 become U+FFFD."""
        ids = np.asarray(ids)
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), DECODE_BLOCK):
            block = ids[start:start + DECODE_BLOCK].tolist()
            yield decoder.decode(b"".join(map(self.transducer.tokens.__getitem__, block)))
        yield decoder.decode(b"", final=True)


_tokenizers: dict[int, Tokenizer] = {}
_forgetting: list[threading.Timer] = []


def _forget() -> None:
    _tokenizers.clear()
    gc.collect()  # a tokenizer and its words refer to each other


@contextmanager
def _worker_tokenizer(shared: Broadcast) -> Iterator[Tokenizer]:
    """One tokenizer per vocabulary and Python worker, so what it learnt serves the next task.

    If none comes soon, its memory is given back to whatever the worker does next.
    """
    while _forgetting:
        _forgetting.pop().cancel()
    key = id(shared.value)
    if key not in _tokenizers:
        _forget()
        _tokenizers[key] = Tokenizer(shared.value)
    try:
        yield _tokenizers[key]
    finally:
        _forgetting.append(threading.Timer(KEEP_SECONDS, _forget))
        _forgetting[-1].daemon = True
        _forgetting[-1].start()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield batch.slice(start, ROWS_PER_BATCH)


def _with_column(batch: pa.RecordBatch, drop: str, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [field for field in batch.schema.names if field not in (drop, name)]
    return pa.RecordBatch.from_arrays([batch.column(field) for field in kept] + [values], [*kept, name])


def _schema(df: DataFrame, drop: str, name: str, kind: str) -> str:
    fields = [f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}"
              for field in df.schema if field.name not in (drop, name)]
    return ", ".join([*fields, f"{name} {kind}"])


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Replace the text column by its token ids (array of int). A null text is empty.

    A column that already has the name of the new one gives way, as it does in ``decode``.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _worker_tokenizer(shared) as tokenizer:
            for batch in _slices(batches):
                ids = [tokenizer.encode(value or "") for value in batch.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield _with_column(batch, text, tokens, values)

    return df.mapInArrow(run, _schema(df, text, tokens, "array<int>"))


def decode(df: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Replace the token column by its text. Null tokens give an empty text."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _worker_tokenizer(shared) as tokenizer:
            for batch in _slices(batches):
                texts = ["".join(tokenizer.decode(ids.values.to_numpy() if ids.is_valid else ()))
                         for ids in batch.column(tokens)]
                yield _with_column(batch, tokens, text, pa.array(texts, pa.string()))

    return df.mapInArrow(run, _schema(df, tokens, text, "string"))


def run_token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every whole text of ``documents`` and decode the ids again.

    Returns ``doc_id``, the number of tokens, and SHA-256 digests of the ids (decimal,
    joined by one space) and of the decoded text. The vocabulary is ``RANKS_FILE`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"), "tokens")
    return decode(coded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
