"""Byte-level BPE: whole texts to token ids and back, over Arrow batches.

The vocabulary is a file of ranks (base64 token, space, rank on each line).
The tokenizers library works on characters, so every byte is written as one
printable character; the driver turns the ranks into merges once and sends
the finished tokenizer to the tasks.  A task splits texts into pieces, mostly
words, and has the library merge each distinct piece once.  Decoding reverses
the byte table.
Tokens may end inside a character, so bytes are joined before they are read
as UTF-8.

A null or empty text has no tokens.  Rows are encoded one by one, whatever
their ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer, models, pre_tokenizers

from pipecleaner.llm.words import slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Unicode white space, spelled out because libraries differ on the separators U+001C to U+001F.
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How texts are split before merging; each match is encoded on its own.  Words, by far the most
#: frequent matches, are tried first; a word never starts like an ending such as 's, so the order is open.
PATTERN = rf""" ?\p{{L}}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"""
KEPT_PIECES = 200_000  # pieces whose ids a task remembers,
KEPT_LENGTH = 24  # if they are no longer than this; longer ones rarely come again


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that merging makes ``token`` from."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        i = pairs.index(min(pairs))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that gives a piece of text the ids of the rank file."""
    characters = byte_characters()
    text = lambda token: "".join(characters[b] for b in token)
    merged = sorted((token for token in ranks if len(token) > 1), key=ranks.get)
    merges = [tuple(map(text, _last_merge(token, ranks))) for token in merged]
    vocabulary = {text(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once while it is remembered."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, array] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(text) for text in texts]
        found = set(chain.from_iterable(split))
        new = [piece for piece in found if piece not in self.known]
        if len(self.known) + len(new) > KEPT_PIECES:
            self.known.clear()
            new = list(found)
        for piece, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = array("i", encoding.ids)
        ids_of = self.known.__getitem__
        ids = [np.fromiter(chain.from_iterable(map(ids_of, pieces)), np.int32) for pieces in split]
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del self.known[piece]
        return ids


@lru_cache(maxsize=1)
def _encoder(made: str) -> PieceEncoder:
    """The encoder of this Python process, which serves one task after another."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return PieceEncoder(Tokenizer.from_str(made))


def _first_characters(text: bytes, lengths: np.ndarray) -> np.ndarray:
    """Character of the text in which each token starts."""
    leads = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return (np.cumsum(leads) - 1)[np.cumsum(lengths) - lengths]


def encode_texts(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    offsets: bool = False,
    digests: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_tokens`` and ``ids``.

    ``tokenizer_dir`` holds ``RANKS_FILE`` and defaults to the environment's
    TOKENIZER_DIR.  With ``offsets``, ``starts`` has the character in which
    each token starts.  With ``digests``, the ids are decoded again, and
    ``ids_sha256`` and ``decoded_sha256`` take the place of ``ids``.  Other
    columns are ignored.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokenizer = build_tokenizer(ranks)
    held = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), _token_bytes(tokenizer)))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, tokens = held.value
        encoder = _encoder(made)
        lengths = np.array([len(token) for token in tokens])
        sha256 = lambda data: hashlib.sha256(data).hexdigest()
        for batch in slices(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            ids = encoder.encode(texts)
            counts = np.array([len(x) for x in ids])
            ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            columns = {"id": batch.column("id"), "n_tokens": pa.array(counts)}
            if digests:
                columns["ids_sha256"] = pa.array([sha256(x.astype("<u4").tobytes()) for x in ids])
                columns["decoded_sha256"] = pa.array([sha256(b"".join([tokens[i] for i in x.tolist()])) for x in ids])
            else:
                columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            if offsets:
                starts = [_first_characters(t.encode(), lengths[x]) for t, x in zip(texts, ids)]
                columns["starts"] = pa.ListArray.from_arrays(ends, np.concatenate(starts).astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    result = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_tokens long, {result}"
    out = rows.mapInArrow(encode, schema + ", starts array<int>" * offsets)
    return out.withColumnRenamed("id", id_column)


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for, from the tokenizer's characters."""
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        tokens[number] = bytes(byte_of[character] for character in token)
    return tokens


def decoded(ids: Column, docs: DataFrame, tokenizer_dir: str | None = None) -> Column:
    """The UTF-8 bytes that lists of token ids stand for."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokens = docs.sparkSession.sparkContext.broadcast(_token_bytes(build_tokenizer(ranks)))

    @F.pandas_udf(BinaryType())
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: b"".join(map(tokens.value.__getitem__, x.tolist())))

    return decode(ids)


@F.pandas_udf(BinaryType())
def packed(lists: pd.Series) -> pd.Series:
    """Token ids as little-endian unsigned 32-bit integers."""
    return lists.map(lambda x: x.astype("<u4").tobytes())
