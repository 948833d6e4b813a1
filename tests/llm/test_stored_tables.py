"""The reports on stored documents and pages, against brute force over the whole tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import (exact_duplicates, fill_in_middle, language_model, languages, main_text, mixing, near_duplicates,
                        packing, repeated_lines, text_sketches, toxicity, url_rules)
from tests.compare import spark_types
from tests.llm.test_duplicates import brute_force_print
from tests.llm.test_text_operators import paragraphs
from tests.llm.test_training_texts import expected_form, without_repeats


def stored(source_dir, table, *columns):
    return list(zip(*(column.to_pylist() for column in pq.read_table(f"{source_dir}/{table}.parquet").select(columns)), strict=True))


def collected(found, columns):
    """The rows of a report, once its first columns have the declared names and types."""
    declared = [tuple(column.split()) for column in columns.split(", ")]
    assert spark_types(found)[:len(declared)] == declared
    return [tuple(row)[:len(declared)] for row in found.collect()]


def remainder(doc_id, parts):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % parts


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def altered(spark, source_dir, folder):
    """The same tables with every label that a report must not learn from changed."""
    part = lambda n: F.crc32(F.col("doc_id").cast("string").cast("binary")) % n
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    docs = docs.withColumns({"lang": F.when(part(3) == 1, F.lit("xx")).otherwise(F.col("lang")), "source": F.lit("elsewhere")})
    docs.coalesce(1).write.parquet(f"{folder}/documents.parquet")
    labels.withColumn("toxic", F.when(part(5) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic"))).coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("report, parts, kept_back, columns", [
    (toxicity.document_toxicity, 5, 0, "doc_id bigint, held_out boolean, score double, predicted int"),
    (languages.document_languages, 3, 1, "doc_id bigint, held_out boolean, lang_pred string, score double")])
def test_labels_of_held_out_documents_are_not_used(spark, source_dir, tmp_path, report, parts, kept_back, columns):
    found = collected(report(spark, source_dir), columns)
    assert Counter(row[0] for row in found) == Counter(i for i, in stored(source_dir, "documents", "doc_id"))
    assert all(held == (None if i is None else remainder(i, parts) == kept_back) for i, held, *_ in found)
    again = collected(report(spark, altered(spark, source_dir, tmp_path)), columns)
    assert sorted(found, key=repr) == sorted(again, key=repr)


def test_held_out_toxic_documents_score_higher_and_clean_ones_stay(spark):
    """With a few hundred toxic examples some toxic texts score below 0.5, but hardly any below a clean one."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxic = dict(stored(folder, "labels", "doc_id", "toxic"))
    scores = {0: [], 1: []}
    for i, held, score, _ in toxicity.document_toxicity(spark, folder).collect():
        if held and toxic.get(i) is not None:
            scores[toxic[i]].append(score)
    clean, bad = np.array(scores[0]), np.array(scores[1])
    assert (bad[:, None] > clean).mean() > 0.97
    assert (clean >= 0.5).mean() < 0.01


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    lang = dict(stored(folder, "documents", "doc_id", "lang"))
    told = [(row.lang_pred, lang[row.doc_id]) for row in languages.document_languages(spark, folder).collect()
            if row.held_out and lang[row.doc_id] and row.lang_pred != "und"]
    assert sum(a == b for a, b in told) > 0.97 * len(told) > 0


def test_rates_give_the_wanted_quality(spark, source_dir):
    found = collected(mixing.document_rates(spark, source_dir), "doc_id bigint, tokens bigint, high_quality double, rate double")
    expected = Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, text in stored(source_dir, "documents", "doc_id", "text"))
    assert Counter(row[:2] for row in found) == expected and min(row[3] for row in found) >= 0
    wanted, tokens = (sum(n * rate * share for _, n, share, rate in (row if own else (*row[:2], 1, row[3]) for row in found)) for own in (1, 0))
    assert abs(wanted / tokens - mixing.QUALITY_TARGETS[1]) < 0.005


def test_baseline_scores_of_all_documents(spark, source_dir, monkeypatch):
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 20_000)
    columns = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    found = collected(language_model.document_scores(spark, source_dir), columns)
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    docs = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), ""]) for i, text in stored(source_dir, "documents", "doc_id", "text")]
    count = Counter(word for i, words in docs if remainder(i, 10) for word in words)
    total = sum(count.values())
    log = lambda word: np.log10((count[word] + 0.1) / (total + 0.1 * (len(count) + 1)))
    expected = [(i, None if i is None else remainder(i, 10) == 0, len(words), sum(w in count for w in words), total, sum(map(log, words)))
                for i, words in docs]
    for row, other in zip(sorted(found, key=repr), sorted(expected, key=repr), strict=True):
        assert row[:5] == other[:5] and abs(row[5] - other[5]) < 1e-6 * abs(other[5]) and row[6] < 0


def test_texts_of_all_pages(spark, source_dir):
    found = collected(main_text.page_texts(spark, source_dir), "page_id bigint, url string, text string, n_chars bigint")
    assert Counter(row[:2] for row in found) == Counter(stored(source_dir, "pages", "page_id", "url"))
    assert all(n == len(text) and text == " ".join(text.split()) and not re.search("</?(p|div|article|script)", text) for _, _, text, n in found)


def test_verdicts_of_all_pages(spark, source_dir):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

    def verdict(url):
        split = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), split[1]), split[2]) if split else ("", "")
        fits = [(len(h + p), h + p, action) for h, p, action in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    found = collected(url_rules.page_verdicts(spark, source_dir), "page_id bigint, host string, path string, rule string, verdict string")
    assert Counter(found) == Counter((i, *verdict(url)) for i, url in stored(source_dir, "pages", "page_id", "url"))


def test_sketches_of_all_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    columns = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    found = sorted(collected(text_sketches.document_versions(spark, folder), columns))
    docs = sorted((i, text or "") for i, text in stored(folder, "documents", "doc_id", "text"))
    prints = defaultdict(set)
    for row, (i, text), (_, after) in zip(found, docs, docs[1:] + docs[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert row[:3] == (i, len(text), sha256(edited))
        for near, other in ((row[5], edited), (row[6], after)):
            a, b = paragraphs(text), paragraphs(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 1e-9
        prints[text].add(row[3])
        prints[edited].add(row[4])
    assert all(len(own) == 1 for own in prints.values())


def test_exact_groups_of_all_documents(spark, source_dir):
    columns = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    found = collected(exact_duplicates.exact_duplicate_report(spark, source_dir), columns)
    groups = defaultdict(list)
    for i, text in stored(source_dir, "documents", "doc_id", "text"):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = [(i, min(own)[1], len(own), i == min(own)[1], sha256(body)) for body, own in groups.items() for _, i in own]
    assert Counter(found) == Counter(expected)


def test_near_groups_of_all_documents(spark, source_dir):
    found = collected(near_duplicates.near_duplicate_report(spark, source_dir), "doc_id bigint, fingerprint string, component_id bigint")
    prints = {(i, text): brute_force_print(text) for i, text in set(stored(source_dir, "documents", "doc_id", "text"))}
    values = np.array(sorted(set(prints.values())), np.uint64)
    first = {value: min(i for (i, _), own in prints.items() if own == value) for value in set(prints.values())}
    group = np.array([first[int(value)] for value in values])
    close = [np.flatnonzero(np.bitwise_count(values ^ value) <= 2) for value in values]
    while True:
        lower = np.array([group[near].min() for near in close])
        if (lower == group).all():
            break
        group = lower
    component = dict(zip(values.tolist(), group.tolist(), strict=True))
    expected = [(i, f"{prints[i, text]:016x}", component[prints[i, text]]) for i, text in stored(source_dir, "documents", "doc_id", "text")]
    assert Counter(found) == Counter(expected)


def test_packed_pieces_of_all_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    pieces, sequences = defaultdict(list), defaultdict(list)
    for i, piece, start, length, crc, sequence, offset in collected(packing.packed_documents(spark, folder), columns):
        pieces[i].append((piece, start, length, crc))
        sequences[sequence].append((offset, length))
    tokenizer, total = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    for i, text in stored(folder, "documents", "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        at = 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces.pop(i))):
            assert (piece, start, crc) == (k, at, zlib.crc32(ids[at:at + length].tobytes()))
            at += length
        assert at == len(ids) and k == (len(ids) - 1) // 1024
        total += at
    assert not pieces and len(sequences) <= -(-total // 1024) * 1.02 + 1
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 1024


def test_repeated_lines_of_all_documents(spark, source_dir):
    columns = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    found = collected(repeated_lines.documents_without_repeats(spark, source_dir), columns)
    expected = without_repeats(stored(source_dir, "documents", "doc_id", "text"), 20, 3)
    assert Counter(found) == Counter((i, lines, dropped, sha256(kept)) for i, kept, lines, dropped in expected)


def test_moved_middles_of_all_documents(spark, source_dir):
    columns = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string"
    found = collected(fill_in_middle.reordered_documents(spark, source_dir), columns)
    expected = []
    for i, text in stored(source_dir, "documents", "doc_id", "text"):
        n, form, output, prefix, middle = expected_form(i, text)
        expected.append((i, n, form, prefix, middle, sha256(output), sha256(text or "")))
    assert Counter(found) == Counter(expected)
