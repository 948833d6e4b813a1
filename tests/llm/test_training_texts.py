"""Fill-in-middle texts, repeated lines and hard negatives against brute force."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import fill_in_middle, hard_negatives, repeated_lines
from strata.llm.wordbytes import SLICE_BYTES

# Made-up texts of letters, marks, line ends and characters beyond ASCII.
TEXTS = ["", None, "a", "One two, three.\n\nFour é中😀 x\x00y \xff", "has a <S> mark", "<S", "<" * 9, "ab1 " * 2000,
         *(("Word%d and <P word " % k) * (k % 7 + 1) for k in range(150))]


def expected_form(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, n)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", text, None, None
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_middles_move_and_come_back(spark):
    texts = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no number"), (900, "long text " * (SLICE_BYTES // 9))]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in texts], "doc_id int, text string, form string, n int").repartition(3)
    made = fill_in_middle.fill_in_middle(docs)
    back = fill_in_middle.restore_text(F.col("output"), F.col("form")).alias("restored")
    key = lambda row: (row[0] is None, row[0] or 0)
    found = sorted(made.select("*", back).collect(), key=key)
    for row, (i, text) in zip(found, sorted(texts, key=key), strict=True):
        assert tuple(row) == (i, *expected_form(i, text), text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def strip_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def without_repeats(docs, min_chars, copies):
    holders = {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(strip_key(line), set()).add(-1 if i is None else i)
    kept = []
    for i, text in docs:
        lines = (text or "").split("\n")
        own = [line for line in lines if len(key := strip_key(line)) < min_chars or len(holders[key]) < copies
               or max(holders[key]) == (-1 if i is None else i)]
        kept.append((i, "\n".join(own), len(lines), len(lines) - len(own)))
    return sorted(kept, key=repr)


@pytest.mark.parametrize("batch", [1, 3, 10000])
def test_repeated_lines_stay_in_the_last_document(spark, batch):
    draw = random.Random(4)
    # Made-up lines: one is in most documents, some in two or three, with changed case and white space.
    pool = ["common line", *(f"line {k}" for k in range(60)), "ÉCOLE line", "école line", "short", "", "\xa0padded line"]
    vary = [str, str.upper, lambda s: f" \t{s}\r", lambda s: s.replace("l", "L")]
    docs = [(i, "\n".join(draw.choice(vary)(pool[0] if draw.random() < 0.4 else draw.choice(pool)) for _ in range(draw.randint(1, 9))))
            for i in range(120)]
    docs += [(5, "common line\nline 1\nline 1"), (5, "common line\nline 1\nline 1"), (None, "common line\nline 2"), (400, None), (401, "")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id int, text string, high int").repartition(5)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(batch))
    try:
        found = repeated_lines.drop_repeated_lines(table, min_chars=6, copies=3).collect()
        assert sorted(map(tuple, found), key=repr) == without_repeats(docs, 6, 3)
    finally:
        spark.conf.set(setting, before)
    assert repeated_lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_bitmaps_are_compressed(spark):
    rows = [(k, "a line that repeats\n" * 5000) for k in range(3)]
    bitmaps = repeated_lines.repeated_line_bitmaps(spark.createDataFrame(rows, "doc_id int, text string"), min_chars=5).collect()
    assert {row.doc: row.n_dropped for row in bitmaps} == {0: 5000, 1: 5000}
    assert all(len(row.keep) < 40 and len(zlib.decompress(row.keep)) == 625 for row in bitmaps)


@pytest.mark.parametrize("size", [1, 100, 10 ** 6, 10 ** 12])
def test_packed_scores_are_exact(size):
    random_ = np.random.default_rng(size)
    anchors, rows = (random_.integers(-size, size + 1, (count, 9)) for count in (5, 31))
    expected = anchors.astype(object) @ rows.astype(object).T
    assert (hard_negatives.packed_scores(anchors, rows) == expected).all()
    assert (hard_negatives.packed_scores(np.abs(anchors), rows[:1]) == np.abs(anchors).astype(object) @ rows[:1].astype(object).T).all()


def brute_force_negatives(rows, positives, negatives):
    vectors = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            vectors[i] = (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
    found = set()
    for a, (label, own) in vectors.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in vectors.items() if i != a)
        for p, i in [s for s in scored if vectors[s[1]][0] == label][:positives]:
            fits = [(-n, j) for n, j in scored if vectors[j][0] != label and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(a, i, rank, j, -p, n) for rank, (n, j) in enumerate(fits[:negatives], start=1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    random_ = np.random.default_rng(2)
    # Made-up vectors with ties, repeats, gaps and values that are not numbers.
    rows = [(i, [float(x) for x in random_.integers(-2, 4, 6) / 4], int(random_.integers(0, 3))) for i in range(300)]
    rows[10:16] = [(10, None, 1), (11, [1.0] * 6, None), (12, [1.0, None], 1), (13, [float("nan")] * 6, 1), (14, [float("inf")] * 6, 1),
                   (None, [9.0] * 6, 1)]
    rows[20] = (20, [0.5, 0.25], 2)
    rows[30] = (30, [5000.0] * 6, 0)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 40)
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id int, embedding array<float>, label int, score int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    collected = list(map(tuple, found.collect()))
    assert len(collected) == len(set(collected)) and set(collected) == brute_force_negatives(rows, 5, 10)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
