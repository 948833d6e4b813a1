"""Language identification by cross-parsing against labelled text.

A suffix automaton of each language's sample text recognises every phrase that
occurs in it. A document is parsed into the longest phrases that a language knows:
the language that needs the fewest phrases for the same text wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.wordbytes import text_slices

# Sample text per language: so many characters, from about so many documents.
SAMPLE_CHARS = 20_000
SAMPLE_DOCUMENTS = 60

# Texts are parsed side by side in pieces of this many characters. A phrase ends at
# the end of a piece, which adds at most one phrase per piece in every language.
PIECE_CHARS = 512

# Letters share this many columns of the transition table, so that scripts with
# thousands of characters don't inflate it.
LETTERS = 96

UNDETERMINED = "und"


class Parser(NamedTuple):
    """One transition table for the automata of all languages.

    ``step[state * letters + letter]`` is the next state, or 0 where no phrase of the
    language goes on that way. ``roots`` holds the first state of each language, and
    ``letter_of`` the letter of each code point: 0 for digits, signs and everything
    that no sample holds, which end a phrase in every language.
    """

    languages: list[str]
    step: np.ndarray
    roots: np.ndarray
    letter_of: np.ndarray
    letters: int


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at < 0:
            continue
        target = moves[at][letter]
        if length[target] == length[at] + 1:
            link[new] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while at >= 0 and moves[at].get(letter) == target:
            moves[at][letter] = copy
            at = link[at]
    return moves


def build_parser(samples: dict[str, str]) -> Parser:
    """Build the automata of sample texts by language."""
    texts = {name: text.lower() for name, text in sorted(samples.items())}
    alphabet = sorted(c for c in set("".join(texts.values())) if c == " " or c.isalpha())
    letter_of = np.zeros(0x110000, np.uint16)
    for number, char in enumerate(alphabet):
        letter_of[[ord(c) for c in (char, char.upper()) if len(c) == 1]] = number % LETTERS + 1
    letters, tables, roots, states = min(len(alphabet), LETTERS) + 1, [], [], 1
    for text in texts.values():
        moves = suffix_automaton(letter_of[[ord(c) for c in text]].tolist())
        table = np.zeros((len(moves), letters), np.int32)
        for state, own in enumerate(moves):
            table[state, list(own)] = list(own.values())
        table[:, 0] = 0
        tables.append(np.where(table > 0, table + states, 0))
        roots.append(states)
        states += len(moves)
    step = np.concatenate([np.zeros((1, letters), np.int32), *tables]).astype(np.int32)
    return Parser(list(texts), step.ravel(), np.array(roots, np.int32), letter_of, letters)


def count_phrases(parser: Parser, points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases each language needs for each text, as an array of texts by languages.

    Text ``i`` is ``points[bounds[i]:bounds[i + 1]]``.
    """
    sizes = np.diff(bounds)
    pieces = -(-sizes // PIECE_CHARS)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    begin = bounds[:-1][owner] + PIECE_CHARS * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(begin + PIECE_CHARS, bounds[1:][owner]) - begin
    order = np.argsort(-length, kind="stable")
    owner, begin, length = owner[order], begin[order], length[order]
    letters = parser.letter_of[points].astype(np.int32)
    count = np.ones((len(parser.roots), len(begin)), np.int32)
    state = np.repeat(parser.roots[:, None], len(begin), axis=1)
    first = parser.step.reshape(-1, parser.letters)[parser.roots]
    active = np.searchsorted(-length, -np.arange(PIECE_CHARS), side="left")
    for k in range(PIECE_CHARS):
        if not (n := active[k]):
            break
        letter = letters[begin[:n] + k]
        # A letter that starts no phrase is a phrase of its own.
        onward = parser.step[state[:, :n] * parser.letters + letter]
        ended = onward == 0
        count[:, :n] += ended
        afresh = first[:, letter]
        state[:, :n] = np.where(ended, np.where(afresh == 0, parser.roots[:, None], afresh), onward)
    return np.array([np.bincount(owner, own, len(sizes)) for own in count]).T


def sample_texts(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Up to ``chars`` characters of text per ``lang``, from about ``documents`` documents.

    Every document of a language has the same chance, settled by the hash of its
    number. Each gives an equal share of the sample, from its middle.
    """
    counts = {row["lang"]: row["count"] for row in labelled.where("lang IS NOT NULL AND length(text) > 0").groupBy("lang").count().collect()}
    if not counts:
        return {}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for lang, count in counts.items():
        wanted = wanted | ((F.col("lang") == lang) & (chance <= documents / count))
    share = max(chars // documents, 1)
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - share * 2) / 2)).cast("int")
    found = labelled.where(wanted & (F.length("text") > 0)).select("lang", "doc_id", F.substring("text", middle, F.lit(share * 2)).alias("text"))
    samples: dict[str, str] = {}
    for row in sorted(found.collect(), key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        samples[row["lang"]] = (samples.get(row["lang"], "") + "\n" + row["text"])[:chars + 1]
    return samples


def language_of(text: Column, samples: dict[str, str]) -> Column:
    """Predict the language of a text column as a struct of ``lang`` and ``score``.

    The score compares the winner's phrases with the runner-up's: 0.5 where they tie
    (the first language by name is taken), near 1 where the runner-up needs many more.
    A text that is null or has no letter is ``und`` with score 0; so is every text
    when there are no samples.
    """
    parser = build_parser(samples)
    points = np.arange(0x110000)
    is_letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, data, offsets in text_slices(texts, 4 << 20):
            code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            lettered = np.diff(np.concatenate([[0], np.cumsum(is_letter[code])])[bounds]) > 0
            if not parser.languages:
                lettered[:] = False
                best = score = np.zeros(len(lettered))
            else:
                phrases = count_phrases(parser, code, bounds)
                best = phrases.argmin(1)
                two = np.sort(phrases, axis=1)[:, :2]
                # Excess of the runner-up in standard deviations of a phrase count.
                gap = (two[:, -1] - two[:, 0]) / np.sqrt(np.maximum(two.sum(1), 1)) if two.shape[1] > 1 else np.inf
                score = 1 / (1 + np.exp(-np.minimum(gap, 30.0) * np.ones(len(best))))
            names += [parser.languages[int(b)] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, score, 0.0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]))], ["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every stored document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_of(F.col("text"), sample_texts(docs.where(~held_out)))
    predicted = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
