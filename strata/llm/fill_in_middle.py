"""Fill-in-middle training texts: a text is cut in three and its middle moved to the end.

A model trained on such texts learns to complete a gap from both sides. Cuts fall
between units, so that no word is torn: a unit is a run of the letters A to Z or any
other single character. Each batch of texts is one pyarrow.compute pipeline over
columns; no Python code runs per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.wordbytes import text_slices

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"

# A byte that no UTF-8 text contains, to end each unit with.
UNIT_END = b"\xff"

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

REORDERED = "doc_id bigint, n bigint, form string, output string, prefix_chars bigint, middle_chars bigint"


def document_draws(doc_id: Column, seed: int, count: int) -> list[Column]:
    """Numbers from 0 to 2**32 - 1 that depend on the seed and the document alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def _join_units(units: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive units, ``sizes[i]`` of them for text i."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, units), pa.scalar(b"", units.type))
    return joined.cast(pa.binary()).view(pa.string())


def reorder_texts(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    """Units, form, output and the code points of prefix and middle of each text (none null)."""
    ended = pc.replace_substring_regex(texts.cast(pa.large_string()), pattern=UNIT, replacement=b"\\0" + UNIT_END)
    lists = pc.split_pattern(ended.view(pa.large_binary()), UNIT_END)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(units), 0)  # what follows the last unit is empty
    units, parents = units.filter(real), parents.filter(real).to_numpy()

    n = np.bincount(parents, minlength=len(texts))
    ordinals = np.arange(len(units)) - (np.cumsum(n) - n)[parents]
    first, second = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    roles = (ordinals >= first[parents]).astype(np.int8) + (ordinals >= second[parents])
    prefix, middle, suffix = (_join_units(units.filter(pa.array(roles == role)), sizes)
                              for role, sizes in enumerate((first, second - first, n - second)))

    marked = pc.match_substring_regex(texts, MARKS).to_numpy(zero_copy_only=False)
    plain = pa.array((n == 0) | marked | (draws[2] % 100 >= 100 - plain_percent))
    suffix_first = pa.array(draws[3] % 100 < suffix_first_percent)
    output = pc.if_else(suffix_first, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""))
    form = pc.if_else(plain, PLAIN, pc.if_else(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
    none = pa.scalar(None, pa.int64())
    lengths = [pc.if_else(plain, none, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return [pa.array(n, pa.int64()), form, pc.if_else(plain, texts, output), *lengths]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Cut every text into prefix, middle and suffix at two random places and mark the parts.

    Returns ``doc_id``, ``n`` (units), ``form``, ``output``, ``prefix_chars`` and
    ``middle_chars`` (code points). Form ``psm`` is ``<P>prefix<S>suffix<M>middle`` and
    ``spm`` is ``<S>suffix<P>prefix<M>middle``; a tenth of the texts stay ``plain``,
    and so do empty texts and those that contain a mark. A null text is empty. The cuts
    depend on ``seed`` and ``doc_id`` alone: repeated rows give equal results, and rows
    without ``doc_id`` share their draws. An empty table gives no rows; columns other
    than ``doc_id`` and ``text`` are ignored. Texts of any length are handled whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REORDERED.split(", ")]
        for batch in batches:
            for first, _, offsets in text_slices(batch.column(1)):
                rows = batch.slice(first, len(offsets) - 1)
                draws = [column.to_numpy() for column in rows.columns[2:]]
                made = reorder_texts(rows.column(1), draws, plain_percent, suffix_first_percent)
                yield pa.RecordBatch.from_arrays([rows.column(0), *made], names)

    draws = [draw.alias(f"draw_{k}") for k, draw in enumerate(document_draws(F.col("doc_id"), seed, 4))]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *draws)
    return texts.mapInArrow(run, REORDERED)


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into this output."""
    parts = F.split(output, MARKS, -1)
    return (F.when(form == PREFIX_FIRST, F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == SUFFIX_FIRST, F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
            .otherwise(output))


def reordered_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-middle form of every stored document, with digests of the output and of the
    text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
