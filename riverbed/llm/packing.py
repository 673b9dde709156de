"""Pack tokenized documents into fixed-length training sequences.

All documents are laid end to end and the resulting stream of tokens is cut every
``length`` tokens. Where a document lies in the stream follows from two passes of
prefix sums: within each partition while its documents are tokenized, and over the
partitions' totals afterwards. No text or token is moved for it, and a document
that crosses a boundary simply gives one piece per sequence.

What is left at the end of the stream is cut into sequences whose lengths are
powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.catalog import read_table
from riverbed.llm.scratch import Scratch

# How this family of byte-level vocabularies splits a text before merging bytes.
_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_CHARS_AT_ONCE = 1 << 20
# The faster encoder runs out of stack on longer stretches of white space.
_LONG_SPACE = re.compile(r"\s{65536}")


def load_encoder(path: str):
    """A function from texts to token ids for a byte-level BPE file of the ``tokenizers`` library.

    The vocabulary is run by ``tiktoken``, which gives the same ids several times
    faster, except for texts with very long stretches of white space. Special tokens that
    stand in a text get their own id.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    tokenizer = Tokenizer.from_file(path)
    alphabet = _byte_alphabet()
    vocabulary = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items()}
    encode = tiktoken.Encoding(os.path.basename(path), pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encoder(text: str) -> list[int]:
        if any(token in text for token in special) or (len(text) >= 65536 and _LONG_SPACE.search(text)):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return encode(text)

    return encoder


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in such a vocabulary: itself, or the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _tokenized(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        part, before = TaskContext.get().partitionId(), 0

        def packed(ids: list, tokens: list) -> pa.RecordBatch:
            nonlocal before
            counts = np.array([len(t) // 4 for t in tokens], np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            parts = pa.array(np.full(len(ids), part), pa.int32())
            columns = [pa.array(ids, pa.int64()), pa.array(tokens, pa.binary()), pa.array(counts), pa.array(starts), parts]
            return pa.RecordBatch.from_arrays(columns, ["id", "tokens", "n_tokens", "local_start", "part"])

        for batch in batches:
            ids, tokens, size = [], [], 0
            for doc_id, text in zip(batch.column("id"), batch.column("text"), strict=True):
                found = encoder(text.as_py() or "") if text.is_valid else []
                ids.append(doc_id.as_py())
                tokens.append(np.array([*found, end_id], "<u4").tobytes())
                size += len(tokens[-1])
                if size > 4 * _CHARS_AT_ONCE:
                    yield packed(ids, tokens)
                    ids, tokens, size = [], [], 0
            yield packed(ids, tokens)

    return run


def tail_cuts(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one begin: powers of two, largest first, that add up to the rest."""
    at, cuts = total - total % length, []
    while at < total:
        cuts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return cuts


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the documents' token stream into sequences of ``length`` tokens; one row per piece of a document.

    Columns: ``id_col``, ``start`` (tokens of the document before the piece),
    ``length``, ``tokens`` (the piece's ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (where the piece lies
    in its sequence). Every document ends with ``end_id``; a null or empty text is
    that token alone. Rows that repeat an id are packed as documents of their own.
    The tokenizer's file must be readable under the same path on every executor.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, tokens binary, n_tokens long, local_start long, part int"
    tokenized = scratch.write(source.mapInArrow(_tokenized(tokenizer_path, end_id), schema))

    # One row per partition: its tokens, and all those before it.
    totals = tokenized.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = scratch.write(totals.select("part", "part_tokens", F.coalesce(before, F.lit(0)).alias("part_start")))
    total = totals.agg(F.sum("part_tokens")).first()[0] or 0
    cuts = tail_cuts(total, length)
    full = total // length

    placed = tokenized.join(totals, "part").withColumn("begin", F.col("part_start") + F.col("local_start"))
    placed = placed.withColumn("end", F.col("begin") + F.col("n_tokens"))
    windows = F.sequence(F.expr(f"begin div {length}"), F.expr(f"(end - 1) div {length}"))
    tail = F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>")
    inside = F.filter(tail, lambda cut: (cut > F.col("begin")) & (cut < F.col("end")))
    starts = F.transform(windows, lambda w: F.greatest(w * length, F.col("begin")))
    starts = F.array_sort(F.array_distinct(F.concat(starts, inside)))
    pieces = placed.select("*", F.posexplode(starts).alias("piece", "at"), starts.alias("starts"))
    until = F.coalesce(F.get("starts", F.col("piece") + 1), F.col("end"))
    in_tail = F.size(F.filter(tail, lambda cut: cut <= F.col("at")))
    sequence = F.when(F.col("at") < full * length, F.expr(f"at div {length}")).otherwise(full + in_tail - 1)
    begins = F.when(F.col("at") < full * length, F.col("at") - F.col("at") % length)
    begins = begins.otherwise(F.array_max(F.filter(tail, lambda cut: cut <= F.col("at"))))
    start = F.col("at") - F.col("begin")
    return pieces.select(
        F.col("id").alias(id_col),
        start.alias("start"),
        (until - F.col("at")).alias("length"),
        F.substring("tokens", (start * 4 + 1).cast("int"), ((until - F.col("at")) * 4).cast("int")).alias("tokens"),
        F.col("n_tokens").alias("doc_tokens"),
        sequence.cast("long").alias("sequence_id"),
        (F.col("at") - begins).cast("long").alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids in place of the ids.

    The tokenizer file is looked for in ``tokenizer_folder``, by default the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read_table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
