"""Cross-document line deduplication using levelled sorted runs of line hashes.

Documents are processed in batches by descending id. Each batch finds its unseen lines with a merge
anti-join against the existing runs and adds them as a new run. The runs therefore record exactly one
owner per line (the document that keeps it), and only occurrences in other documents need counting. A growing
corpus can persist its runs and supply its own batches incrementally. Only built-in Spark functions are used.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tastemesh.llm.documents import (
    KEY,
    WHITESPACE,
    key_columns,
    text_or_empty,
    unwrap_rows,
    attach_results,
)
from tastemesh.llm.sorted_runs import HASH_COLUMNS, SortedRuns
from tastemesh.operators.joins import skew_aware_join, task_count
from tastemesh.storage.scratch import materialise, release


def drop_shared_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_docs: int = 3,
    n_batches: int = 4,
    fan_in: int = 3,
) -> DataFrame:
    """Remove lines shared across documents from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming whitespace and lowercasing A-Z. A line of
    at least ``min_length`` code points that appears under at least ``min_docs`` distinct ids is kept only
    under the largest id, which retains all its occurrences. Rows with a null id count as one document that
    sorts below all others, and duplicate rows count once. Null or empty text counts as one empty line and is
    left unchanged. ``n_batches`` and ``fan_in`` only tune performance and do not affect the result.
    """
    lines = materialise(_hash_lines(docs, min_length))
    line_owners = SortedRuns(task_count(lines), fan_in)
    for batch in _batch_by_descending_id(lines, n_batches):
        line_owners.add(batch)
    duplicates = materialise(
        lines.join(line_owners.entries(), [*HASH_COLUMNS, "_id"], "left_anti")
    )
    release(lines, *line_owners.runs())

    per_doc = duplicates.groupBy(*HASH_COLUMNS, "_id").agg(count("*").alias("n_lines"))
    counts = per_doc.groupBy(*HASH_COLUMNS).agg(
        (count("*") + 1).alias("n_docs"), F.sum("n_lines").alias("n_lines")
    )
    shared = materialise(counts.filter(col("n_docs") >= min_docs))
    cleaned = _remove_lines(
        docs,
        skew_aware_join(
            duplicates, shared, HASH_COLUMNS, KEY, "left_semi", n_facts="n_lines"
        ),
    )
    release(duplicates, shared)
    return cleaned


def drop_seen_lines(
    batch: DataFrame, seen: SortedRuns, min_length: int = 20
) -> DataFrame:
    """Add a batch of documents to ``seen``, and remove from the batch any lines owned by another document.

    A line is kept in the first batch that contains it, under the largest id. Emitted output cannot be revised
    when a third document arrives, so two are enough; otherwise this behaves like ``drop_shared_lines``.
    The history is read in place and never shuffled. The operation is idempotent: replaying a batch,
    immediately or later, gives the same result, so an interrupted job can safely be rerun.
    """
    lines = materialise(_hash_lines(batch, min_length))
    seen.add(lines)
    cleaned = _remove_lines(
        batch, lines.join(seen.entries_for(lines), [*HASH_COLUMNS, "_id"], "left_anti")
    )
    release(lines)
    return cleaned


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    dropped = materialise(
        lines_to_drop.groupBy(*KEY).agg(collect_set("line").alias("dropped"))
    )
    joined = attach_results(docs, dropped).withColumn(
        "lines", split(text_or_empty("row.text"), "\n")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda idx: col("lines")[idx]), "\n"
    )
    is_unchanged = col("dropped").isNull()
    return unwrap_rows(
        joined,
        text=when(is_unchanged, col("row.text")).otherwise(cleaned_text),
        n_lines=size("lines").cast("long"),
        n_dropped=when(is_unchanged, 0).otherwise(size("dropped")).cast("long"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    lines = texts.select(*KEY, posexplode(split("text", "\n")).alias("line", "content"))
    lines = lines.withColumn("content", btrim("content", lit(WHITESPACE))).filter(
        length("content") >= min_length
    )
    lines = lines.withColumn("content", _lower_ascii(col("content")))
    return lines.select(
        *KEY,
        "line",
        *(xxhash64(lit(name), "content").alias(name) for name in HASH_COLUMNS)
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _batch_by_descending_id(lines: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield descending id ranges with similar line counts. Bounds are approximate, but every line is covered."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = (
        lines.agg(percentile_approx("_id", quantiles)).first()[0] if quantiles else None
    )
    for bound in sorted(set(bounds or []), reverse=True):
        yield lines.filter(col("_id") > bound)
        lines = lines.filter(col("_id") <= bound)
    yield lines
