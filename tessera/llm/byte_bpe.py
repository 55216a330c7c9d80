"""Byte-level BPE: encode whole texts into token ids and decode ids into bytes.

The vocabulary is a local rank file (one ``base64(bytes) rank`` pair a line)
that every executor can open.  No special tokens exist: their strings are
ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

#: How a text splits into the pieces that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Long texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16

#: Text bytes after which a batch of results goes back to Spark.
FLUSH_BYTES = 4 << 20

#: White space in such long runs makes one piece, but is too much for the library's pattern search.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{%d,}" % LONG_SPACE)

#: No piece runs from a visible character into white space, so a cut between them is safe.
_SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n])")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each Python process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text at boundaries that no piece crosses; a stretch without one stays whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of one text."""
    found, start = [], 0
    encode = lambda stretch: [encoding.encode_to_numpy(part, disallowed_special=()) for part in parts(stretch)]
    for space in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
        # The last character stays with what follows, as in the split pattern.
        end = space.end() if space.end() == len(text) else space.end() - 1
        found += encode(text[start : space.start()])
        found.append(np.array(encoding._encode_single_piece(text[space.start() : end]), np.uint32))
        start = end
    found += encode(text[start:] if start else text)
    return found[0] if len(found) == 1 else np.concatenate(found)


def encode_decode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns one row per row of ``docs``: the id column, ``token_ids``
    (array<int>) and ``decoded`` (binary).  A null text counts as empty and
    has no ids; ids may be null or repeat; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)

        def result(ids: list, tokens: list, decoded: list) -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in tokens]))).astype(np.int32)
            values = pa.array(np.concatenate(tokens).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.ListArray.from_arrays(offsets, values), pa.array(decoded, pa.binary())],
                [id_col, "token_ids", "decoded"],
            )

        for batch in batches:
            id_type, size = batch.schema.field(0).type, 0
            ids, tokens, decoded = [], [], []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                found = encode_text(encoding, text.as_py() or "")
                ids.append(key.as_py())
                tokens.append(found)
                decoded.append(encoding.decode_bytes(found.tolist()))
                size += len(decoded[-1])
                if size > FLUSH_BYTES:
                    yield result(ids, tokens, decoded)
                    ids, tokens, decoded, size = [], [], [], 0
            if ids:
                yield result(ids, tokens, decoded)

    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, token_ids array<int>, decoded binary")


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 of the ids (decimal, joined by commas) and of the decoded bytes."""
    return encoded.select(
        id_col,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; counts and digests prove the round trip."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(encode_decode(read_table(spark, data_dir, "documents"), os.path.join(folder, RANK_FILE)))
