"""Byte-level BPE: encoding by a finite-state transducer, and streaming decoding.

The ranks of a vocabulary define one division of any text piece into tokens: merge
the pair of lowest rank until none is left. A division is that one if and only if
each two neighbours stay apart when merged by themselves, so it can be built from
left to right. ``Transducer`` reads a piece byte by byte. Its state is what the
future can still depend on: each place where a token may have begun that is not yet
complete, with the bytes since and the token before it. Tokens are written as soon
as they are the same from all these places. States and moves are made when first met and kept.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, islice
from operator import getitem

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.tables import free_name
from parcelspark.sources.tables import read_table

# Splits a text into the pieces that tokens never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

# States and pieces a worker keeps before it starts afresh.
MAX_STATES = 600_000
MAX_PIECES = 400_000
# A long piece is written in blocks, each up to where the next token is certain.
BLOCK_BYTES = 256


class State(dict):
    """Next states by byte; one that is missing is made when it is asked for.

    ``open`` is what the future depends on: the bytes since the earliest place where a
    longer token may have begun, then for each such place how many bytes ago it was and
    the token that ends there (-1 at the start). The last of these places is the one
    reached; ``token`` ends there, ``length`` bytes long."""

    __slots__ = "move", "open", "token", "length"

    def __missing__(self, byte: int) -> State:
        return self.move(self, byte)


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.begins = {t[:k] for t in ranks for k in range(1, len(t))}
        self.grown: dict[int, dict[bytes, tuple[bytes, ...]]] = {0: {}, -1: {}}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.apart: dict[int, bool] = {}
        self.start = self.state((b"", 0, -1))

    def state(self, places: tuple) -> State:
        found = self.states.get(places)
        if found is None:
            found = self.states[places] = State()
            found.move, found.open, found.token = self.move, places, places[-1]
            found.length = len(self.tokens.get(found.token, b""))
        return found

    def merged(self, text: bytes, below: int) -> list[bytes]:
        """``text`` by the definition, with merges of ranks under ``below`` only: the
        pair of lowest rank first, the leftmost of equals."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def growth(self, token: bytes, end: int) -> tuple[bytes, ...]:
        """What stands at the first (``end`` 0) or last (-1) place of ``token`` while it
        is merged, up to ``token`` itself; nothing if merging doesn't lead there."""
        grown = self.grown[end].get(token)
        if grown is None:
            parts = self.merged(token, self.ranks[token])
            inner = () if len(parts) != 2 else self.growth(parts[end], end)
            grown = self.grown[end][token] = (*inner, token) if inner or len(token) == 1 else ()
        return grown

    def follows(self, last: int, token: bytes) -> bool:
        """Whether ``token`` can stand after ``last``: no pair across their border is
        ever merged before one of its sides is merged within its own token."""
        right = self.growth(token, 0)
        if last < 0 or not right:
            return bool(right)
        pair = last << 32 | self.ranks[token]
        if pair not in self.apart:
            self.apart[pair] = self._stay_apart(self.growth(self.tokens[last], -1), right)
        return self.apart[pair]

    def _stay_apart(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> bool:
        never = len(self.tokens)
        i = j = 0
        while True:
            across = self.ranks.get(left[i] + right[j], never)
            next_left = self.ranks[left[i + 1]] if i + 1 < len(left) else never
            next_right = self.ranks[right[j + 1]] if j + 1 < len(right) else never
            if across < next_left and across <= next_right and across < never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def move(self, state: State, byte: int) -> State:
        before = state.open
        recent, here, after = before[0] + bytes((byte,)), -1, []
        for i in range(1, len(before), 2):
            ago, last = before[i] + 1, before[i + 1]
            since = recent[len(recent) - ago :]
            if here < 0 and since in self.ranks and self.follows(last, since):
                here = self.ranks[since]
            if since in self.begins:
                after += ago, last
        state[byte] = reached = self.state((recent[len(recent) - after[0] :] if after else b"", *after, 0, here))
        return reached

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is a token itself is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        out: list[int] = []
        passed, wait = [self.start], BLOCK_BYTES
        for i in range(0, len(piece), BLOCK_BYTES):
            if len(self.states) > MAX_STATES:
                self.forget()
                passed[-1] = self.state(passed[-1].open)
            passed += islice(accumulate(piece[i : i + BLOCK_BYTES], getitem, initial=passed[-1]), 1, None)
            if len(passed) > wait and i + BLOCK_BYTES < len(piece):
                certain = self.certain(passed)
                out += self.tokens_of(passed[: certain + 1])
                passed = passed[certain:]
                wait = max(BLOCK_BYTES, 2 * len(passed))
        return out + self.tokens_of(passed)

    def certain(self, passed: list[State]) -> int:
        """The last place where tokens end in every reading of the last state."""
        common: set[int] | None = None
        for ago in passed[-1].open[1::2]:
            at, ends = len(passed) - 1 - ago, set()
            while at > 0:
                ends.add(at)
                at -= passed[at].length
            common = ends if common is None else common & ends
        return max(common or (), default=0)

    def tokens_of(self, passed: list[State]) -> list[int]:
        """The tokens that end in the last of the ``passed`` states: the one before the
        first byte, then one for each byte."""
        out, at = [], len(passed) - 1
        while at > 0:
            state = passed[at]
            out.append(state.token)
            at -= state.length
        out.reverse()
        return out


class Pieces(dict):
    """Ids of the pieces met lately, packed as little-endian 32-bit integers; a new
    piece is encoded when it is asked for. Once there are ``MAX_PIECES``, those that
    have not been asked for since the last time are forgotten."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.transducer.encode(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) < 64:
            if len(self) >= MAX_PIECES // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PIECES).findall
        self.packed = Pieces(ranks)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, self.split(text)))


def read_vocabulary(path: str) -> bytes:
    """A rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> Encoder:
    return Encoder(parse_ranks(vocabulary))


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(vocabulary).items()}


def decode_stream(blocks: Iterable[Iterable[int]], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of ids that comes in blocks. A character whose bytes are
    divided between blocks comes with its last byte; bytes that are no UTF-8 come as
    the replacement character."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield decoder.decode(b"".join(map(tokens.__getitem__, block)))
    yield decoder.decode(b"", final=True)


def encode_texts(docs: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: each whole text as ids, packed as little-endian
    32-bit integers. No special tokens; a null or empty text has no ids."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary)
        return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return docs.withColumn(free_name(docs, "token_ids"), encode(F.col(text_col).cast("string")))


def decode_tokens(df: DataFrame, vocabulary: bytes, ids_col: str = "token_ids", block: int = 1 << 14) -> DataFrame:
    """``df`` with ``decoded``: the text of packed ids (see ``encode_texts``); null reads as none."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        tokens, out = _tokens(vocabulary), []
        for p in packed:
            ids = np.frombuffer(p.as_py() or b"", "<u4")
            blocks = (ids[i : i + block].tolist() for i in range(0, len(ids), block))
            out.append("".join(decode_stream(blocks, tokens)))
        return pa.array(out, pa.string())

    return df.withColumn(free_name(df, "decoded"), decode(F.col(ids_col)))


def document_tokens(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    vocabulary = read_vocabulary(path or vocabulary_path())
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    ids = encode_texts(docs, vocabulary).select("doc_id", "token_ids")
    return decode_tokens(ids, vocabulary).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
