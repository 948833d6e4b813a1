"""Packing of tokenised documents into training sequences by best fit.

Documents are sorted by length and gaps by the room left in them. In each round the
longest documents still open take the smallest gaps that hold them, ranks decide
which document goes into which gap, and the gaps shrink. Documents of one length
are interchangeable, so a round matches whole runs: it needs how many documents
have each length, never the documents themselves. Spark ranks the documents within
their runs and places each by its rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.staging import staged
from strata.llm.subwords import encode_texts, load_vocabulary
from strata.llm.wordbytes import text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2

# Texts encoded together: the more, the fewer distinct words are encoded again.
ENCODED_BYTES = 6 << 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def match_runs(lengths: Mapping[int, int], capacity: int) -> np.ndarray:
    """Best-fit rounds over runs of equally long documents, longest first.

    ``lengths`` counts the documents of each length from 1 to ``capacity``. A row
    (length, rank, sequence, offset, each) puts the documents of that length from
    ``rank`` on into consecutive sequences from ``sequence`` on, ``each`` of them
    into one sequence from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs (first sequence, sequences)
    rooms: list[int] = []
    placed, opened = [], 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in gaps:
                gaps[room] = []
                insort(rooms, room)
            gaps[room].append((first, count))

    for length in sorted(lengths, reverse=True):
        left, rank = lengths[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = min(room // length, left)
            full = min(count, left // each)
            placed.append((length, rank, first, capacity - room, each))
            leave(room - each * length, first, full)
            leave(room, first + full, count - full)
            rank, left = rank + full * each, left - full * each
    return np.array(placed, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, folder: str, capacity: int, end_id: int, vocabulary: str = "byte_bpe_50k") -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut those longer than ``capacity``.

    All pieces of a cut document but the first are full. ``task`` and ``place`` number
    the pieces of each length within the task that made them.
    """
    ranks_file, tokenizer_file = (os.path.join(folder, vocabulary + kind) for kind in (".tiktoken", ".json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        subwords, tokenizer = load_vocabulary(ranks_file), Tokenizer.from_file(tokenizer_file)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        for batch in batches:
            numbers, texts, rows = batch.column(0).to_pylist(), batch.column(1), []
            for first, data, offsets in text_slices(texts, ENCODED_BYTES):
                ids, begin = encode_texts(data, offsets, subwords)
                whole = data.tobytes()
                marked = any(token.encode() in whole for token in special)
                for k in range(len(offsets) - 1):
                    own = ids[begin[k]:begin[k + 1]]
                    if marked and any(t in (text := whole[offsets[k]:offsets[k + 1]].decode()) for t in special):
                        own = tokenizer.encode(text, add_special_tokens=False).ids
                    own = np.append(np.asarray(own, "<u4"), np.uint32(end_id)).astype("<u4")
                    stop, piece, start = (len(own) - 1) % capacity + 1, 0, 0
                    while start < len(own):
                        length = stop - start
                        rows.append((numbers[first + k], piece, start, length, zlib.crc32(own[start:stop].data), task, seen[length]))
                        seen[length] += 1
                        start, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k in (1, 5) else pa.int64()) for k, c in enumerate(columns)],
                [field.split()[0] for field in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as best fit finds.

    Returns a row per piece of a document: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. The
    pieces of a sequence follow each other without gaps. A null or empty text is a
    document of its end id alone; a repeated row is packed again; an empty table
    gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = staged(cut_documents(docs, tokenizer_folder, capacity, end_id))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = staged(by_task.select("length", "task", "n", F.coalesce(before, F.lit(0)).alias("before")))
    # One number per length, so at most ``capacity`` rows come to the driver.
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    matches = match_runs(lengths, capacity)
    order = np.lexsort((matches[:, 1], matches[:, 0]))
    length, rank, sequence, offset, each = matches[order].T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ranks = (batch.column(k).to_numpy() for k in (3, 5))
            # Rows of one length are consecutive; find the last that starts at or before the rank.
            low, high = np.searchsorted(length, own), np.searchsorted(length, own, side="right")
            while (open_ := high - low > 1).any():
                middle = (low + high) // 2
                after = rank[middle] > ranks
                high = np.where(open_ & after, middle, high)
                low = np.where(open_ & ~after, middle, low)
            further = ranks - rank[low]
            at = [sequence[low] + further // each[low], offset[low] + further % each[low] * own]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, at)],
                                             [field.split()[0] for field in PLACED.split(", ")])

    ranked = pieces.join(counts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(place, PLACED)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 1024 tokens.

    The vocabulary is read from the folder in the environment variable TOKENIZER_DIR.
    """
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
