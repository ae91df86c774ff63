"""Byte-level BPE: encode whole documents to token ids and decode them again.

Encoding goes through one shuffle of distinct words.  The documents are cut into blocks
of bounded size.  Every block sends each distinct pre-token (a match of the split
pattern) once, the tasks that receive them encode each distinct word once, and the ids
travel back to the blocks, where every document is put together in the order of its
pre-tokens.  A word that is frequent in the corpus is one row per block, so no word makes
a hot key, and neither the words nor the texts ever meet in one place.

Words and texts move as packed, compressed Arrow tables, which keeps the shuffle below
the size of the input.  Encoding and decoding need only the rank table, whose size is
fixed by the tokenizer.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from candlewick.llm.common import pack, read_table, text_batches, unpack

# The public split pattern of the byte-level vocabularies stored as rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 8 << 20
SEND_BYTES = 2 << 20
KNOWN_WORDS = 1_000_000  # words that a task remembers the ids of; beyond that it starts anew
# A space that another white-space character follows: there, matches can reach across it.
_RUN = re.compile(r" (?!\S)")


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and id per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def splitter(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """A function that lists all matches of the split pattern in a text, in order."""
    return regex.compile(pattern).findall


def pieces(text: str) -> list[str] | None:
    """Cut a text at its spaces, or return None where matches could span a cut.

    A match of the pattern starts with at most one space and holds no other unless it is
    white space only.  So if every space is followed by something visible, the first piece,
    and each later one with a space before it, can be split by themselves, and repeated
    pieces need splitting only once.
    """
    return None if _RUN.search(text) else text.split(" ")


class _PieceIds(dict):
    """Token ids of a space and a piece, worked out when a piece is met for the first time."""

    def __init__(self, to_ids: Callable[[str], bytes]):
        super().__init__()
        self.to_ids = to_ids

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.to_ids(" " + piece)
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ids`` holds the
    token ids as little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``).
    A null or empty text has no tokens.  Every input row gives one output row, repeated
    and null ids included; an empty table gives an empty result.

    ``docs`` is read twice and must give the same rows in the same order, as stored tables do.
    Otherwise words are missing where the texts arrive, which raises a ``KeyError``.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(ranks)  # fixed by the tokenizer: some 50,000 short entries
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        # Words and texts are sent by different tasks, which must name a block alike: by what it holds.
        for table, _ in text_batches(batches, BLOCK_BYTES):
            digest = xxhash.xxh64()
            for text in table["text"]:
                digest.update(text.as_buffer())
                digest.update(b"\0")
            yield digest.intdigest() - (1 << 63), table

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter(pattern)
        for block, table in blocks(batches):
            whole, later = set(), set()
            for text in table["text"].to_pylist():
                parts = pieces(text)
                if parts is None:
                    whole.update(split(text))
                else:
                    whole.update(split(parts[0]))
                    later.update(parts[1:])
            for piece in later:
                whole.update(split(" " + piece))
            by_share: list[list[str]] = [[] for _ in range(shares)]
            for word in sorted(whole):
                by_share[zlib.crc32(word.encode()) % shares].append(word)
            rows = [(k, pack(pa.table({"word": words}))) for k, words in enumerate(by_share) if words]
            yield pa.RecordBatch.from_pydict({
                "share": pa.array([k for k, _ in rows], pa.int32()),
                "block": pa.array([block] * len(rows), pa.int64()),
                "data": pa.array([data for _, data in rows], pa.binary())})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        to_ids = _word_encoder(held.value, pattern)
        for batch in batches:
            out = []
            for data in batch["data"].to_pylist():
                words = unpack(data)["word"].to_pylist()
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = to_ids(word)
                out.append(pack(pa.table({"word": words, "ids": pa.array([known[w] for w in words], pa.binary())})))
            yield pa.RecordBatch.from_pydict({
                "block": batch["block"], "kind": pa.array([0] * len(out), pa.int32()),
                "data": pa.array(out, pa.binary())})

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, table in blocks(batches):
            for part, _ in text_batches(iter(table.to_batches()), SEND_BYTES):
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int64()), "kind": pa.array([1], pa.int32()),
                    "data": pa.array([pack(part, level=6)], pa.binary())})

    id_type = texts.schema["doc_id"].dataType
    id_arrow = to_arrow_type(id_type)

    def reassemble(parts: pa.Table) -> pa.Table:
        split = splitter(pattern)
        ids_of: dict[str, bytes] = {}
        kinds, packed = parts["kind"].to_pylist(), parts["data"]
        for kind, data in zip(kinds, packed):
            if kind == 0:
                table = unpack(data.as_py())
                ids_of.update(zip(table["word"].to_pylist(), table["ids"].to_pylist()))

        def joined(text: str) -> bytes:
            return b"".join([ids_of[word] for word in split(text)])

        of_piece, doc_ids, out = _PieceIds(joined), [], []
        for kind, data in zip(kinds, packed):
            if kind == 1:
                table = unpack(data.as_py())
                doc_ids.append(table["doc_id"])
                for text in table["text"].to_pylist():
                    cut = pieces(text)
                    if cut is None:
                        out.append(joined(text))
                    else:
                        out.append(joined(cut[0]) + b"".join(map(of_piece.__getitem__, cut[1:])))
        ids = pa.chunked_array([c for column in doc_ids for c in column.chunks], id_arrow)
        return pa.table({"doc_id": ids, "n_tokens": pa.array([len(x) // 4 for x in out], pa.int64()),
                         "ids": pa.array(out, pa.binary())})

    words = (texts.mapInArrow(distinct_words, "share int, block long, data binary").repartitionById(shares, F.col("share"))
             .mapInArrow(encode_words, "block long, kind int, data binary"))
    sent = texts.mapInArrow(send_texts, "block long, kind int, data binary")
    return words.unionByName(sent).groupBy("block").applyInArrow(
        reassemble, f"doc_id {id_type.simpleString()}, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids`` stand for.

    The ids are looked up in the token-byte table of the vocabulary.  Null ids decode to
    no bytes; an id outside the vocabulary raises an error.
    """
    size = max(ranks.values(), default=-1) + 1
    table: list[bytes | None] = [None] * size
    for token, rank in ranks.items():
        table[rank] = token
    held = encoded.sparkSession.sparkContext.broadcast(table)
    names = [f.name for f in encoded.schema.fields if f.name != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = held.value.__getitem__
        for batch in batches:
            out = [b"".join(map(token_bytes, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            columns = [batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out, pa.binary())], [*names, "decoded"])

    kept = encoded.select(*names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(run, f"{fields}, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every document and decode the ids again: token count and digests of both.

    Comparing ``decoded_sha256`` with the digest of the stored text proves that a
    tokenized corpus lost nothing.  ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return with_digests(read_table(spark, tables_dir, "documents"), ranks).drop("ids")


def with_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, ids`` of every document."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def _word_encoder(ranks: dict[bytes, int], pattern: str) -> Callable[[str], bytes]:
    made: list[tiktoken.Encoding] = []  # takes a while to set up, and most blocks never need it

    def to_ids(word: str) -> bytes:
        if not made:
            made.append(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}))
        return np.array(made[0].encode_ordinary(word), "<u4").tobytes()

    return to_ids
