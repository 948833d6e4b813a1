"""Fingerprints of text versions as invertible Bloom lookup sketches.

A paragraph is a line, and long lines are cut at ends of sentences or words. The start
of a text is cut more finely, so that the first half of any text holds whole paragraphs.
The digest of a paragraph is added to three cells of a small table. Subtracting the
tables of two versions cancels what they share. Cells left with a single digest reveal it;
taking it out of its other cells reveals more, until all differing digests are known.
A text's fingerprint is such a table. Where two fingerprints differ too much, the same
paragraphs are tried again in larger tables, and digests that no table separates are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.ranges import range_edges, range_of

# A line, or 160 to 480 characters of it up to the next end of a sentence or cell. Where
# there is none, certain word ends or characters serve, so that cuts follow the content.
PARAGRAPH = (r"[^\n]{160,480}?(?:[.!?;|] |(?![^\n]))|[^\n]{160,480}?(?:[adent] |[。，、])"
             r"|[^\n]{160,480}?[ 05jqxzJQXZ]|[^\n]{1,480}")

# The first line is cut after so many characters, whatever it holds. Each part is
# a few times longer than all before it, so a text of any length shares some with its half.
FIRST_CUTS = (0, 1, 4, 16, 64, 256)

# Cells in each third of a text's fingerprint.
WIDTH = 8

# Texts that differ too much for their fingerprints are compared in groups of about this many
# paragraphs, each with a table of its own, so that the work grows with the text and
# not with its square. A group that fails is tried again in larger tables.
GROUP = 5
RETRIES = (WIDTH, 3 * WIDTH, 9 * WIDTH, 27 * WIDTH)
PEELING_ROUNDS = 10

THIRDS = range(3)
LEAST = -2 ** 63


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside nested functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs, sorted."""
    head = F.regexp_extract(text, rf"\A[^\n]{{0,{FIRST_CUTS[-1]}}}", 0)

    def parts(head: Column) -> Column:
        first = F.array(*(F.substring(head, a + 1, b - a) for a, b in pairwise(FIRST_CUTS)))
        rest = F.substring(text, F.char_length(head) + 1, F.char_length(text))
        return F.concat(F.filter(first, lambda part: part != ""), F.regexp_extract_all(rest, F.lit(PARAGRAPH), F.lit(0)))

    return F.sort_array(F.array_distinct(F.transform(_let(head, parts), lambda part: F.xxhash64(part))))


def _placed(digests: Column, width: Column) -> Column:
    """Each digest with its check value and its place in the three thirds of a table."""
    return F.transform(digests, lambda d: F.struct(
        d.alias("digest"), F.hash(d).alias("check"), F.lit(1).alias("count"),
        *((F.call_function("shiftright", d, F.lit(16 * third)).bitwiseAND(F.lit(0xFFFF)) % width).cast("int").alias(f"at_{third}")
          for third in THIRDS)))


def _add(cell: Column, other: Column, sign: int = 1) -> Column:
    return F.struct((cell["count"] + sign * other["count"]).alias("count"), cell["digest"].bitwiseXOR(other["digest"]).alias("digest"),
                    cell["check"].bitwiseXOR(other["check"]).alias("check"))


def sketch(digests: Column, width: Column) -> Column:
    """A table of three times ``width`` cells (count, digest, check); each digest is in one cell per third."""
    empty = F.struct(F.lit(0).alias("count"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("check"))

    def third(placed: Column, k: int) -> Column:
        return F.transform(F.sequence(F.lit(0), width - 1), lambda at: F.aggregate(
            F.filter(placed, lambda p: p[f"at_{k}"] == at), empty, lambda cell, p: _add(cell, p)))

    return _let(_placed(digests, width), lambda placed: F.concat(*(third(placed, k) for k in THIRDS)))


def _peel(state: Column, width: Column) -> Column:
    """Take every digest that stands alone in a cell out of the whole table."""
    def take_out(alone: Column) -> Column:
        # Digests of the second text have a count of minus one.
        placed = F.zip_with(_placed(F.transform(alone, lambda c: c["digest"]), width), alone, lambda p, c: p.withField("count", c["count"]))

        def left(cell: Column, at: Column, placed: Column) -> Column:
            own = F.filter(placed, lambda p: F.when(at < width, p["at_0"] == at).when(at < 2 * width, p["at_1"] == at - width)
                           .otherwise(p["at_2"] == at - 2 * width))
            return F.aggregate(own, cell, lambda rest, p: _add(rest, p, -1))

        rest = _let(placed, lambda placed: F.transform(state["table"], lambda cell, at: left(cell, at, placed)))
        found = F.concat(state["found"], F.transform(alone, lambda c: c["digest"]))
        return F.when(F.size(alone) == 0, state).otherwise(F.struct(rest.alias("table"), found.alias("found")))

    single = F.filter(state["table"], lambda c: (F.abs(c["count"]) == 1) & (F.hash(c["digest"]) == c["check"]))
    return _let(F.array_distinct(single), take_out)


def recovered(a: Column, b: Column, width: Column) -> Column:
    """The digests by which two sketches differ, or null where they are too many for the table."""
    start = F.struct(F.zip_with(a, b, lambda x, y: _add(x, y, -1)).alias("table"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, lambda state, _: _peel(state, width),
                       lambda state: F.when(~F.exists(state["table"], lambda c: (c["count"] != 0) | (c["digest"] != 0)), state["found"]))


def differences(a: Column, b: Column) -> Column:
    """The digests that only one of two short arrays holds, recovered from their sketches."""
    found = F.aggregate(F.array(*map(F.lit, RETRIES)), F.lit(None).cast("array<bigint>"), lambda found, width: F.when(
        found.isNotNull(), found).otherwise(recovered(sketch(a, width), sketch(b, width), width)))
    return F.coalesce(found, F.concat(F.array_except(a, b), F.array_except(b, a)))


def _groups(digests: Column, bits: Column) -> Column:
    """Sorted digests, cut into ``2**bits`` groups by their first bits."""
    steps = F.transform(F.sequence(F.floor(F.log2(F.size(digests) + 1)).cast("int"), F.lit(0), F.lit(-1)),
                        lambda k: F.call_function("shiftleft", F.lit(1), k))

    def start(steps: Column, group: Column) -> Column:
        """How many digests lie before the group, by binary search."""
        least = F.call_function("shiftleft", group.cast("long"), 64 - bits).bitwiseXOR(F.lit(LEAST))
        return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(digests, low + step - 1) < least, low + step).otherwise(low))

    last = F.call_function("shiftleft", F.lit(1), bits) - 1
    starts = _let(steps, lambda steps: F.concat(F.transform(F.sequence(F.lit(0), last), lambda group: start(steps, group)),
                                                F.array(F.size(digests))))
    return _let(starts, lambda at: F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(
        digests, F.get(at, k) + 1, F.get(at, k + 1) - F.get(at, k))))


def count_differences(a: Column, b: Column) -> Column:
    """How many digests only one of two sorted arrays of any length holds."""
    bits = F.greatest(F.lit(1), F.ceil(F.log2(F.greatest(F.size(a), F.size(b), F.lit(1)) / GROUP))).cast("int")
    pairs = _let(bits, lambda bits: F.arrays_zip(_groups(a, bits).alias("a"), _groups(b, bits).alias("b")))
    return F.aggregate(pairs, F.lit(0), lambda total, pair: total + F.size(differences(pair["a"], pair["b"])))


def likeness(a: Column, b: Column, print_a: Column | None = None, print_b: Column | None = None) -> Column:
    """Shared paragraphs over all paragraphs (0 to 1) of two sorted arrays of digests; 1 if both are empty.

    The fingerprints tell how many differ. Only where those are too many for them, larger
    tables are made.
    """
    width = F.lit(WIDTH)
    prints = [sketch(digests, width) if own is None else own for digests, own in ((a, print_a), (b, print_b))]
    both = F.size(a) + F.size(b)

    def share(differing: Column) -> Column:
        return F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing))

    return _let(F.coalesce(F.size(recovered(*prints, width)), count_differences(a, b)), share)


def sketch_text(table: Column) -> Column:
    """A sketch as text: count, digest and check of each cell in hexadecimal digits."""
    return F.array_join(F.transform(table, lambda c: F.concat_ws(".", F.hex(c["count"]), F.hex(c["digest"]), F.hex(c["check"]))), " ")


def with_next(docs: DataFrame) -> DataFrame:
    """Each document beside the next one by ``doc_id``; the first follows the last.

    Documents are dealt into ranges of ``doc_id``. The first document of a range is
    also sent to the range before it.
    """
    edges = range_edges(docs.select("doc_id"))
    ranged = docs.withColumn("range", range_of(F.col("doc_id"), edges))
    over_ranges = Window.orderBy("range")  # one row per range
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("doc_id"))
    lent = firsts.select("doc_id", F.coalesce(F.lag("range").over(over_ranges),
                                              F.max("range").over(Window.partitionBy(F.lit(1)))).alias("range"))
    borrowed = docs.join(F.broadcast(lent), "doc_id").dropDuplicates(["range"])
    rows = ranged.withColumn("lent", F.lit(False)).unionByName(borrowed.withColumn("lent", F.lit(True)))
    following = F.lead(F.struct("text", "digests")).over(Window.partitionBy("range").orderBy("lent", "doc_id"))
    return rows.withColumn("next", following).where("NOT lent").drop("range", "lent")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, and compare their sketches.

    The edited text ends in the beginning of the next document instead of its own
    second half. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text is empty and
    has no paragraph, like every other empty text; a paragraph that repeats counts once; a single document
    follows itself; an empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digests", paragraph_digests(F.col("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.char_length("text") - half)
    edited = with_next(texts).withColumn("edited", F.concat(kept, F.substring("next.text", F.lit(1), half)))
    edited = edited.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                           "digests", paragraph_digests(F.col("edited")).alias("edited_digests"), F.col("next.digests").alias("next_digests"))
    versions = ("digests", "edited_digests", "next_digests")
    own, changed, following = (F.col(name) for name in versions)
    printed = edited.select("*", *(sketch(F.col(name), F.lit(WIDTH)).alias(f"print_of_{name}") for name in versions))
    print_own, print_changed, print_following = (F.col(f"print_of_{name}") for name in versions)
    return printed.select("doc_id", "n_chars", "edited_sha256", sketch_text(print_own).alias("fingerprint"),
                          sketch_text(print_changed).alias("edited_fingerprint"),
                          likeness(own, changed, print_own, print_changed).alias("near_edited"),
                          likeness(own, following, print_own, print_following).alias("near_next"))


def document_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored document compared with an edited version and with its successor."""
    return compare_versions(spark.read.parquet(f"{source_dir}/documents.parquet"))
