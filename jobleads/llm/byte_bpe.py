"""Byte-level BPE over whole texts: overlapping chunks, stitched where they agree.

A split pattern cuts a text into pre-tokens, and each pre-token is encoded by
merge ranks on its own.  The pattern only looks ahead, so two passes that ever
cut at the same place cut alike from there on.  Long texts therefore need not
be pre-tokenised in one piece:

1. Every text is cut into chunks that overlap; chunks of long texts are dealt
   over the cluster and pre-tokenised in parallel.
2. Within an overlap, the cuts of the earlier chunk are right and those of the
   later chunk soon fall in with them.  The first cut that both have is the
   seam.  Should an overlap hold no common cut (one pre-token longer than the
   overlap), the earlier chunk is read on until it meets one.
3. The pre-tokens between the seams are encoded.  Each task remembers the ids
   of the short pre-tokens it has met, so most cost one look-up.

Texts of one chunk, nearly all of them, are encoded where they are read,
without a shuffle.  Decoding concatenates the bytes of the ids' entries.
Ids travel as little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the public 50k byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Documents that a task hands back at once.
PER_BATCH = 1_000

# Longer pre-tokens are rare and not remembered.
LONGEST = 32

# Texts below this code point are split by the faster standard library, with its classes spelt out.
WIDE = re.compile("[^\x00-\u024f]")


@lru_cache(maxsize=1)
def _splitters() -> tuple[regex.Pattern, re.Pattern]:
    """The split pattern for any text and for texts below U+0250."""
    space = r"\p{White_Space}"  # the standard libraries' own \s also takes control characters
    general = SPLIT_PATTERN.replace(r"[^\s", "[^" + space).replace(r"\S", f"[^{space}]").replace(r"\s", space)
    letter, number, blank = (
        "".join(re.escape(chr(c)) for c in range(0x250) if regex.match(kind, chr(c))) for kind in (r"\p{L}", r"\p{N}", space))
    narrow = (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{blank}{letter}{number}]+"
        f"|[{blank}]+(?![^{blank}])|[{blank}]+"
    )
    return regex.compile(general), re.compile(narrow)


@dataclass(frozen=True)
class ChunkSettings:
    """``chunk`` and ``overlap`` are in characters; ``remembered`` bounds the pre-tokens a task keeps, each of ``LONGEST`` characters at most."""

    chunk: int = 65_536
    overlap: int = 256
    remembered: int = 200_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file (one base64 token and its rank per line), from a local path."""
    with open(path, "rb") as lines:
        return lines.read()


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Decoder:
    """Gives back the bytes that ids stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.entries = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.entries[rank] = token

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Encoder(dict):
    """Maps a pre-token to its ids as bytes and remembers it, within a bound."""

    def __init__(self, ranks: dict[bytes, int], remembered: int):
        super().__init__()
        self.remembered = remembered
        self.merge = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = self.merge.encode_ordinary(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= LONGEST:
            if len(self) >= self.remembered:
                self.clear()
            self[piece] = packed
        return packed

    @staticmethod
    def splitter(text: str) -> re.Pattern | regex.Pattern:
        return _splitters()[text.isascii() or not WIDE.search(text)]

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.splitter(text).findall(text)))

    def cuts(self, text: str) -> np.ndarray:
        """Where each pre-token of ``text`` ends."""
        return np.fromiter((m.end() for m in self.splitter(text).finditer(text)), np.int64)


@lru_cache(maxsize=1)
def _coders(content: bytes, remembered: int) -> tuple[Encoder, Decoder]:
    """A worker process builds both once; tasks empty what the encoder remembers when they end."""
    ranks = _parse_ranks(content)
    return Encoder(ranks, remembered), Decoder(ranks)


def stitch(starts: list[int], chunks: list[str], cuts: list[np.ndarray], encoder: Encoder) -> bytes:
    """Ids of a text from its overlapping chunks and their own cuts, in order.

    ``starts`` are the chunks' places in the text, ``cuts`` the ends of their
    pre-tokens, counted from the chunk's start.
    """
    ids, text, at, known = [], chunks[0], starts[0], cuts[0]  # text begins at a true cut, ``at``
    for start, chunk, own in zip(starts[1:], chunks[1:], cuts[1:]):
        # The last cut of a chunk that the text goes on from is where it was torn, not a true one.
        common = np.intersect1d(known[:-1] + at, np.append(0, own[:-1]) + start)
        if len(common):
            seam = int(common[0])
            ids.append(_encode_to(text, known, seam - at, encoder))
            text, known = chunk[seam - start :], own[own + start > seam] + start - seam
            at = seam
        else:
            text += chunk[at + len(text) - start :]
            known = encoder.cuts(text)
    ids.append(_encode_to(text, known, len(text), encoder))
    return b"".join(ids)


def _encode_to(text: str, cuts: np.ndarray, end: int, encoder: Encoder) -> bytes:
    ends = cuts[cuts <= end].tolist()
    return b"".join([encoder[text[a:b]] for a, b in zip([0, *ends], ends)])


def encode(
    docs: DataFrame,
    ranks: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: ChunkSettings = ChunkSettings(),
    decoded: bool = False,
) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids``, and if wanted ``decoded``, the bytes that `decode` makes of the ids.

    A null text counts as empty and has no ids.  Repeated rows each keep their
    row.  Special tokens are never produced: their strings are ordinary text.
    """
    content = docs.sparkSession.sparkContext.broadcast(ranks)
    source = docs.select(
        F.col(f"`{id_column}`").alias("id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")
    )
    id_type = source.schema["id"].dataType.simpleString()
    is_long = F.length("text") > settings.chunk + settings.overlap
    made = f"id {id_type}, ids binary" + ", decoded binary" * decoded


    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, back = _coders(content.value, settings.remembered)
        for batch in batches:
            for part in (batch.slice(i, PER_BATCH) for i in range(0, len(batch), PER_BATCH)):
                ids = [own.encode(t.as_py()) for t in part["text"]]
                columns = {"id": part["id"], "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array(map(back.decode, ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
        own.clear()

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, text in zip(*(batch[c].to_pylist() for c in ("id", "digest", "text"))):
                starts = list(range(0, max(1, len(text) - settings.overlap), settings.chunk))
                pieces = [text[s : s + settings.chunk + settings.overlap] for s in starts]
                yield pa.RecordBatch.from_pydict(
                    {"id": pa.array([key] * len(starts), batch["id"].type), "digest": [digest] * len(starts),
                     "start": pa.array(starts, pa.int64()), "chunk": pieces})

    def pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = _coders(content.value, settings.remembered)
        for batch in batches:
            cuts = pa.array((own.cuts(c.as_py()).astype("<i4").tobytes() for c in batch["chunk"]), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, cuts], [*batch.schema.names, "cuts"])

    def join_up(chunks: pd.DataFrame) -> pd.DataFrame:
        # Rows with the same id and text bring the same chunks: one of each start is stitched, each row answered.
        copies = int((chunks["start"] == 0).sum())
        once = chunks.drop_duplicates("start").sort_values("start")
        cuts = [np.frombuffer(c, "<i4").astype(np.int64) for c in once["cuts"]]
        own, back = _coders(content.value, settings.remembered)
        ids = stitch(once["start"].tolist(), once["chunk"].tolist(), cuts, own)
        own.clear()
        columns = {"id": [chunks["id"].iloc[0]] * copies, "ids": [ids] * copies}
        return pd.DataFrame(columns | ({"decoded": [back.decode(ids)] * copies} if decoded else {}))

    short = source.where(~is_long).mapInArrow(whole, made)
    pieces = source.where(is_long).withColumn("digest", F.sha2("text", 256)).mapInArrow(
        cut_up, f"id {id_type}, digest string, start long, chunk string")
    dealt = pieces.repartition("digest", "start").mapInArrow(
        pre_tokenise, f"id {id_type}, digest string, start long, chunk string, cuts binary")
    long = dealt.groupBy("id", "digest").applyInPandas(join_up, made)
    return short.unionByName(long).select(
        F.col("id").alias(id_column), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), *short.columns[1:]
    )


def decode(encoded: DataFrame, ranks: bytes, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of each row's ids, one entry after the other.

    Null ids decode to null.  A column named ``decoded`` is replaced.
    """
    content = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def to_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Decoder(_parse_ranks(content.value))
        for batch in batches:
            yield pd.Series([None if ids is None else own.decode(ids) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", to_bytes(F.col(f"`{ids_column}`")))
