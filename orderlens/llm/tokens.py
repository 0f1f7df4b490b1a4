"""Exact token ids, token counts and decoding for byte-level BPE vocabularies."""

from __future__ import annotations

import codecs
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import bpe

CHUNK = 1 << 16


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Both live as long as the Python worker, so that later tasks find them filled.


@lru_cache(2)
def _encoder(path: str) -> bpe.Encoder:
    return bpe.Encoder(bpe.read_tiktoken(path))


@lru_cache(2)
def _counter(path: str) -> bpe.Counter:
    return bpe.Counter(*bpe.read_json(path))


class StreamDecoder:
    """Turns a stream of tokens into text, whatever bytes they split.

    The state is the beginning of a character whose other bytes are still to
    come. For each state and token the text and the next state are worked out
    once, by an incremental UTF-8 decoder, and then looked up. Bytes that no
    character has become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.steps: dict[tuple[bytes, int], tuple[str, bytes]] = {}
        self.whole = {}  # text of the tokens that may stand between two characters
        for token, data in tokens.items():
            try:
                self.whole[token] = data.decode()
            except UnicodeDecodeError:
                pass

    def step(self, rest: bytes, token: int) -> tuple[str, bytes]:
        """The text that ``token`` completes after the bytes ``rest``, and what then is left."""
        step = self.steps.get((rest, token))
        if step is None:
            decoder = codecs.getincrementaldecoder("utf-8")("replace")
            text = decoder.decode(rest + self.tokens[token])
            step = self.steps[rest, token] = text, decoder.getstate()[0]
        return step

    def decode(self, tokens) -> str:
        """The text of a whole sequence of tokens."""
        try:
            return "".join(map(self.whole.__getitem__, tokens))
        except KeyError:
            pass
        parts, rest = [], b""
        for token in tokens:
            text, rest = self.step(rest, token)
            parts.append(text)
        return "".join(parts) + rest.decode(errors="replace")


@lru_cache(2)
def _decoder(path: str) -> StreamDecoder:
    return StreamDecoder(_encoder(path).transducer.rules.text)


def _ids(texts: pa.Array, path: str) -> pa.Array:
    encode_text, parts, ends = _encoder(path).encode, [], [0]
    for text in texts:
        ids = encode_text(text.as_py() or "")
        parts.append(np.frombuffer(ids, np.int32))
        ends.append(ends[-1] + len(ids))
    values = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _decoded(lists: pa.Array, path: str) -> pa.Array:
    decode_ids = _decoder(path).decode
    return pa.array([decode_ids(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in lists],
                    pa.string())


def token_ids(text: Column, path: str) -> Column:
    """The token ids of each text by the rank file at ``path``; null counts as empty."""
    return F.arrow_udf(lambda texts: _ids(texts, path), "array<int>")(text)


def decoded_text(ids: Column, path: str) -> Column:
    """The text that each list of token ids stands for; null gives an empty text."""
    return F.arrow_udf(lambda lists: _decoded(lists, path), "string")(ids)


def token_round_trip(text: Column, path: str) -> Column:
    """``ids`` of each text, and ``decoded``, the text that they give back.

    Both steps run in one Python worker, which holds the vocabulary once.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, path)
        return pa.StructArray.from_arrays([ids, _decoded(ids, path)], ["ids", "decoded"])

    return F.arrow_udf(round_trip, "ids array<int>, decoded string")(text)


def encode_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text"
                     ) -> DataFrame:
    """One row per input row: its key, ``ids`` and ``decoded``, the text the ids give back.

    Null texts count as empty and have no ids. Repeated rows give repeated
    results; other columns are left out.
    """
    return docs.select(F.col(key), F.inline(F.array(token_round_trip(F.col(text), path))))


class ChunkMap(NamedTuple):
    """What one chunk of a text adds to the token count, whatever text comes before it.

    The tokenizer is certain to be in its start state where white space follows
    a visible character. ``head`` is the text before the first such place,
    ``count`` the number of tokens from there to the last such place, and
    ``tail`` the text after it. A chunk without such a place is all ``head``
    and has no ``tail``.
    """

    head: str
    count: int
    tail: str | None


class TextCounter:
    """Counts the tokens of texts of any length by composing maps of their chunks."""

    restart = staticmethod(regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})").search)
    last_restart = staticmethod(
        regex.compile(r"(?r)(?<=\P{White_Space})(?=\p{White_Space})").search)

    def __init__(self, counter: bpe.Counter):
        self.tokens = counter.count

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = self.restart(chunk)
        if first is None:
            return ChunkMap(chunk, 0, None)
        start, end = first.start(), self.last_restart(chunk).start()
        return ChunkMap(chunk[:start], self.tokens(chunk[start:end]), chunk[end:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; the operation is associative."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.count, left.tail + right.head)
        border = self.tokens(left.tail + right.head)
        return ChunkMap(left.head, left.count + border + right.count, right.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        if len(text) <= chunk:
            return self.tokens(text)
        maps = [self.chunk_map(text[at:at + chunk]) for at in range(0, len(text), chunk)]
        while len(maps) > 1:  # neighbours in pairs, so that each level halves the maps
            pairs = [self.compose(*maps[at:at + 2]) for at in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs):]
        whole = maps[0]
        return self.tokens(whole.head) + whole.count + self.tokens(whole.tail or "")


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of each text by the ``tokenizer.json`` at ``path``; 0 for null."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        count_text = TextCounter(_counter(path)).count
        return pa.array([count_text(text.as_py() or "") for text in texts], pa.int64())

    return count(text)


def count_documents(docs: DataFrame, path: str, limit: int = 1024, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per input row: key, ``n_bytes``, ``n_tokens`` and whether that exceeds ``limit``.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows give repeated
    results; other columns are left out.
    """
    counted = docs.select(F.col(key),
                          F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
                          .alias("n_bytes"),
                          token_count(F.col(text), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
