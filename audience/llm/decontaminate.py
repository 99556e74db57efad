"""Finding benchmark passages in documents, with DataFrame functions only.

A benchmark item is cut in windows of 13 words. Hashing every window of every document
would hash each word 13 times; instead documents are hashed in adjoining runs of about
half a window. Any occurrence of a window holds one whole run, so looking the runs up in
the broadcast table of the items' runs finds every place to verify, and each document
word is hashed once. Found places are compared on the hash of the whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
#: Share of a document's words, as 1/n, from which on it counts as contaminated.
CONTAMINATED_PART = 20
#: Larger benchmark tables are joined by a shuffle.
BROADCAST_ROWS = 5_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_array(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    low = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hash(start: str, length: str, most: int) -> str:
    """SQL for the hash of ``length`` of the ``words`` from ``start`` on, ``most`` at most.

    Words are taken one by one, as slicing an array copies all of it; nulls past the end
    of the run leave the hash as it is.
    """
    taken = ", ".join(f"if({k} < {length}, get(words, {start} + {k}), null)" for k in range(most))
    return f"xxhash64({length}, {taken})"


def window_table(benchmark: DataFrame, item: str, text: str, window: int = WINDOW) -> DataFrame:
    """``(run_hash, run, ahead, window_hash, window_length, item)`` per run to look up.

    ``run`` is half the window's length, rounded up. There is a row for each run of a
    window that the first run inside an occurrence can be: the one that begins ``ahead``
    words into the window. Short items have runs of their own length, so the few words
    they share with many documents cost longer windows nothing.
    """
    longest = (window + 1) // 2
    runs = ", ".join(_hash(f"first + {ahead}", "run", longest) for ahead in range(longest))
    return (
        benchmark.select(F.col(item).cast("string").alias("item"), word_array(F.col(text)).alias("words"))
        .where("item is not null and size(words) > 0")
        .withColumn("window_length", F.least(F.size("words"), F.lit(window)))
        .withColumn("run", F.expr("int((window_length + 1) div 2)"))
        .withColumn("first", F.explode(F.expr("sequence(0, size(words) - window_length)")))
        .select(
            "item", "window_length", "run", F.expr(_hash("first", "window_length", window)).alias("window_hash"),
            F.posexplode(F.expr(f"array({runs})")).alias("ahead", "run_hash"),
        )
        .where("ahead < run").distinct()
    )


def _runs(length: int) -> str:
    """SQL for the adjoining runs of a document's words, each with its first word's place."""
    return f"""
        if(size(words) < {length}, cast(array() as array<struct<at:int,hash:bigint>>),
           transform(sequence(0, int(size(words) div {length}) - 1),
                     i -> named_struct('at', i * {length}, 'hash', {_hash(f"i * {length}", str(length), length)})))"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``(key, n_words, n_hit, n_items, items_sha256, contaminated)`` per row of ``docs``.

    A window is ``window`` consecutive words of an item, or the whole item if it has
    fewer words; ``n_hit`` counts document words inside any occurrence of one. ``n_items``
    counts the items with such windows and ``items_sha256`` is the digest of their ids,
    sorted as text. A document is contaminated if at least 1 in 20 of its words are hit.
    Null texts have no words; items without an id or words are left out, and rows that
    repeat an item's id add to its windows. Repeated and null keys are ordinary rows.
    """
    table = window_table(benchmark, item, item_text, window).persist()
    lengths = [r[0] for r in table.select("run").distinct().collect()]  # at most half a window's length many
    if table.count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    # the first entry, which matches nothing, stands for the document itself
    runs = F.expr(f"concat(array(named_struct('at', -1, 'hash', cast(null as bigint))){''.join(', ' + _runs(n) for n in sorted(lengths))})")
    looked_up = (
        docs.select(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"), word_array(F.col(text)).alias("words"))
        # computed before they are unfolded: unfolding a column runs in generated code, which
        # hands the words on without a copy for each run
        .select("id", "row", "words", F.size("words").alias("n_words"), runs.alias("runs"))
        .select("id", "row", "words", "n_words", F.inline("runs").alias("at", "hash"))
        .join(table, F.col("hash") == F.col("run_hash"), "left")
        .where("hash is null or run_hash is not null")
        .withColumn("start", F.col("at") - F.col("ahead"))
    )
    occurs = F.expr(f"start >= 0 and start + window_length <= n_words and {_hash('start', 'window_length', window)} = window_hash")
    hits = (
        looked_up.select("id", "row", "n_words", "start", "item", (F.col("start") + F.col("window_length")).alias("end"), occurs.alias("hit"))
        .groupBy("row")
        .agg(
            F.first("id").alias("id"),
            F.first("n_words").cast("long").alias("n_words"),
            F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct("start", "end")))).alias("places"),
            F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("item")))).alias("items"),
        )
    )
    covered = F.expr("""
        aggregate(places, named_struct('total', 0L, 'end', 0),
            (seen, place) -> named_struct(
                'total', seen.total + greatest(place.end - greatest(place.start, seen.end), 0),
                'end', greatest(place.end, seen.end)),
            seen -> seen.total)""")
    return hits.withColumn("n_hit", covered).select(
        F.col("id").alias(key), "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_PART >= F.col("n_words"))).alias("contaminated"),
    )
