"""Language-model scores of documents, beside a word-frequency baseline.

The model is a causal self-attention network over classes of subwords, trained on all
training documents: tasks fit copies of it to their shares of the corpus, and the
copies are averaged after each round. How probable a subword is within its class comes
from counts over all training documents.

Subwords that begin a word and those that continue one never share a class. So the network
also tells how likely a word ends after its last subword, and its probabilities of all
words in one place add up to one at most. A word is taken half from the network and half
from its frequency: the network alone cannot know which combinations of subwords are
common words. The baseline multiplies the smoothed frequencies of all words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.attention import CLASSES, Model, new_model, score_tokens, train
from strata.llm.staging import staged
from strata.llm.subwords import Vocabulary, encode_words, load_vocabulary
from strata.llm.wordbytes import LOWER, text_slices, word_bounds, xxh64

# One copy of the network is fitted to about this many subwords, a part in each round.
# A smaller corpus is gone through several times until as many were used.
SHARE_TOKENS = 2 ** 20
ROUNDS = 8

# Parameters are averaged as multiples of this, so that their order does not matter.
UNIT = 2.0 ** -32

# Words that make up at least this share of all tokens are looked up in every task, so
# there are at most 2**22 of them (64 MB), in usual texts some 200,000. The other words of
# a text are stored and joined by a shuffle, which takes more room than all other steps.
FREQUENT_SHARE = 2.0 ** -22

# Every text ends with a token of its own: a word hash that stands for no word, and
# class 0 of the network.
END_HASH = 0

SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<struct<token:long,network:double>>"


def _words(texts: pa.Array, vocabulary: Vocabulary):
    """Distinct lower-cased words of each slice of texts with their subword ids.

    Yields (first row, first word of each text, number of each word, hashes of the
    distinct words, ids, position of each distinct word's first id). An id that begins a
    word is doubled; one that continues it is doubled plus one.
    """
    for first, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, words = word_bounds(data, offsets)
        which, hashes = pd.factorize(xxh64(data, starts, ends))
        at = np.zeros(len(hashes), np.int64)
        at[which[::-1]] = np.arange(len(which))[::-1]
        ids, begin = encode_words(data, starts[at], ends[at], vocabulary)
        ids = 2 * ids.astype(np.int64) + 1
        ids[begin[:-1][np.diff(begin) > 0]] -= 1
        yield first, words, which, hashes, ids, begin


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """How often each word (``subword`` false, by hash) and each subword id occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_file)
        ids_seen, texts_seen = np.zeros(2 * len(vocabulary.id_bytes), np.int64), 0

        def rows(subword: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), subword)), pa.array(keys.astype(np.int64)), pa.array(counts.astype(np.int64))],
                ["subword", "token", "n"])

        for batch in batches:
            texts_seen += len(batch)
            for _, _, which, hashes, ids, begin in _words(batch.column(0), vocabulary):
                counts = np.bincount(which, minlength=len(hashes))
                np.add.at(ids_seen, ids, np.repeat(counts, np.diff(begin)))
                yield rows(False, hashes.view(np.int64), counts)
        used = np.flatnonzero(ids_seen)
        yield rows(True, used, ids_seen[used])
        yield rows(False, np.array([END_HASH]), np.array([texts_seen]))

    return (docs.select("text").mapInArrow(run, "subword boolean, token long, n long")
            .groupBy("subword", "token").agg(F.sum("n").alias("n")).where("n > 0"))


def subword_classes(ids: np.ndarray, counts: np.ndarray, size: int, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each subword, log probability within its class, and share of each class.

    The most frequent have classes of their own. Of the last two classes, one holds the
    other subwords that begin a word (even ids), one those that continue it.
    """
    seen = np.full(size, 0.1)
    seen[ids] += counts
    class_of = CLASSES - 2 + np.arange(size) % 2
    class_of[np.argsort(-seen, kind="stable")[:CLASSES - 3]] = np.arange(1, CLASSES - 2)
    total = np.bincount(class_of, seen, CLASSES)
    within = np.log(seen / total[class_of])
    total[0] = texts + 0.1
    return class_of, within, total / total.sum()


def _classes(ids: np.ndarray, begin: np.ndarray, which: np.ndarray, words: np.ndarray,
             class_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all texts of a slice, each text ended by class 0.

    Also returns where each text begins, and where each word does, with the end of all.
    """
    size = np.diff(begin)[which]
    after = np.concatenate([[0], np.cumsum(size)])
    flat = class_of[ids][np.repeat(begin[:-1][which] - after[:-1], size) + np.arange(after[-1])]
    ends = after[words[1:]]
    word_at = after + np.append(np.repeat(np.arange(len(words) - 1), np.diff(words)), len(words) - 2)
    return np.insert(flat, ends, 0), np.concatenate([[0], ends + np.arange(1, len(words))]), word_at


def train_network(docs: DataFrame, ranks_file: str, class_of: np.ndarray, share: np.ndarray, tokens: int) -> Model:
    """Train the network on all ``docs``, which hold ``tokens`` subwords.

    Documents are dealt by hash to shares and rounds. In a round every share fits a copy
    of the network to its documents, starting from the average of the round before.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_file)
        for batch in batches:
            for first, words, which, _, ids, begin in _words(batch.column(1), vocabulary):
                classes, bounds, _ = _classes(ids, begin, which, words, class_of)
                # Without the end of each text, the 256 other classes fit into a byte.
                texts = [(own[:-1] - 1).astype(np.uint8).tobytes() for own in np.split(classes, bounds[1:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:first + len(texts)], pa.array(texts, pa.binary())], ["key", "classes"])

    model, shares = new_model(share), max(1, tokens // SHARE_TOKENS)
    rounds = ROUNDS if shares > 1 else 1  # a single copy needs no averaging
    passes = max(1, -(-SHARE_TOKENS // max(tokens, 1))) if shares == 1 else 1
    sizes = [table.size for table in model]

    def fit(done: int, model: Model):
        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by([("key", "ascending"), ("classes", "ascending")])
            texts = [np.append(np.frombuffer(own, np.uint8).astype(np.int64) + 1, 0) for own in table["classes"].to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(own) for own in texts])])
            own = train(model, np.concatenate(texts), bounds, passes, done / rounds, (done + 1) / rounds,
                        table["share"][0].as_py())
            return packed(np.rint(np.concatenate([part.ravel() for part in own]) / UNIT).astype(np.int64), 1)
        return run

    def packed(total: np.ndarray, copies: int) -> pa.Table:
        return pa.table({"total": pa.array([total.tobytes()], pa.binary()), "copies": pa.array([copies], pa.int64())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, copies = np.zeros(sum(sizes), np.int64), 0
        for batch in batches:
            for own, count in zip(batch.column(0), batch.column(1), strict=True):
                total += np.frombuffer(own.as_py(), np.int64)
                copies += count.as_py()
        yield from packed(total, copies).to_batches()

    part = F.pmod("key", F.lit(shares * rounds))
    encoded = staged(docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(encode, "key long, classes binary")
                     .select("key", "classes", (part % rounds).alias("round"), F.floor(part / rounds).alias("share")))
    for done in range(rounds):
        # Shares are small but take long, so each gets a partition that is not merged with others.
        dealt = encoded.where(F.col("round") == done).repartition(shares, "share")
        copies = dealt.groupBy("share").applyInArrow(fit(done, model), "total binary, copies long")
        sums = copies.repartition(int(np.ceil(shares ** 0.5))).mapInArrow(add, "total binary, copies long").collect()
        count = sum(row["copies"] for row in sums)
        if count:
            mean = sum(np.frombuffer(row["total"], np.int64) for row in sums) * (UNIT / count)
            model = Model(*(part.reshape(table.shape).astype(np.float32)
                            for part, table in zip(np.split(mean, np.cumsum(sizes)[:-1]), model, strict=True)))
    return model


def score_documents(docs: DataFrame, held_out: Column, ranks_file: str) -> DataFrame:
    """Score every text by a model learned from the documents that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` and ``score`` (both log10 probabilities).
    A null or empty text consists of its end; repeated rows are scored alike; without
    training documents all tokens count as unseen; an empty table gives no rows. Other
    columns are ignored.
    """
    marked = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    seen = marked.where("NOT held_out")
    counts = staged(count_tokens(seen, ranks_file))
    words = counts.where("NOT subword")
    total, distinct = (value or 0 for value in words.agg(F.sum("n"), F.count("*")).first())
    least = max(1, int(np.ceil(total * FREQUENT_SHARE)))
    frequent = words.where((F.col("n") >= least) | (F.col("token") == END_HASH)).select("token", "n").toArrow().sort_by("token")
    known, often = frequent["token"].to_numpy(), frequent["n"].to_numpy()
    texts = int(often[known == END_HASH].sum())
    room = total + 0.1 * (distinct + 1)

    pieces = counts.where("subword").select("token", "n").toArrow()
    size = 2 * len(load_vocabulary(ranks_file).id_bytes)
    class_of, within, share = subword_classes(pieces["token"].to_numpy(), pieces["n"].to_numpy(), size, texts)
    model = train_network(seen, ranks_file, class_of, share, int(pieces["n"].to_numpy().sum()) + texts)
    opens = np.zeros(CLASSES, bool)  # classes that come after the end of a word
    opens[0] = opens[class_of[::2]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, row = load_vocabulary(ranks_file), TaskContext.get().partitionId() << 40
        # Counts per distinct word; the last entry stands for the end of a text.
        for batch in batches:
            for first, words, which, hashes, ids, begin in _words(batch.column(2), vocabulary):
                keys = np.append(hashes.view(np.int64), END_HASH)
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                count = np.where(found, often[at], 0) if len(known) else np.zeros(len(keys))
                if least == 1:
                    found[:] = True  # every word of the training texts is in the table
                found[-1] = True
                value = np.where(found, np.log10((count + 0.1) / room), 0)
                upto = lambda per_word: np.diff(np.concatenate([[0], np.cumsum(per_word)])[words])
                classes, bounds, word_at = _classes(ids, begin, which, words, class_of)
                tokens, opened = score_tokens(model, classes, bounds, opens)
                sums = np.concatenate([[0], np.cumsum(tokens)])
                inner = np.concatenate([[0], np.cumsum(within[ids])])[begin]
                start, stop = word_at[:-1], word_at[:-1] + np.diff(begin)[which]
                # That a word starts here is given; that it ends after its last subword is not.
                network = sums[stop] - sums[start] + np.diff(inner)[which] + opened[stop] - opened[start]
                last = bounds[1:] - 1
                frequency = np.where(found, value * np.log(10), -np.inf)
                halves = lambda a, b: np.logaddexp(a, b) - np.log(2)
                missing = ~found[:-1][which]
                # The join below averages the missing words with their frequencies.
                score = upto(np.where(missing, 0, halves(network, frequency[:-1][which]))) + halves(tokens[last] - opened[last], frequency[-1])
                pairs = pa.StructArray.from_arrays([hashes.view(np.int64)[which[missing]], network[missing] / np.log(10)], ["token", "network"])
                rare = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(missing)])[words], pairs)
                rows = slice(first, first + len(words) - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(len(words) - 1)), *(batch.column(k)[rows] for k in (0, 1)),
                    pa.array(np.diff(words) + 1), pa.array((upto((count[:-1] > 0)[which]) + (count[-1] > 0)).astype(np.int64)),
                    pa.array(upto(value[:-1][which]) + value[-1]), pa.array(score / np.log(10)), rare.cast(pa.list_(pairs.type))],
                    [field.split()[0] for field in SCORED.split(", ")])
                row += len(words) - 1

    scored = staged(marked.select("doc_id", "held_out", "text").mapInArrow(run, SCORED))
    looked_up = scored.select("row", F.inline("rare")).join(words.select("token", "n"), "token", "left")
    n = F.coalesce("n", F.lit(0))
    frequency = (n + 0.1) / room
    rest = looked_up.groupBy("row").agg(
        F.sum(F.log10(frequency)).alias("more"), F.sum((n > 0).cast("long")).alias("known"),
        F.sum(F.log10((F.pow(F.lit(10.0), "network") + frequency) / 2)).alias("more_score"))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score of every stored document, learned from nine tenths of them.

    The subword vocabulary is read from the folder in the environment variable TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(docs, held_out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
