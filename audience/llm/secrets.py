"""Credentials in texts, judged by how widely each value is copied.

A first pass gathers the values assigned to names like ``password``. A second one finds
candidates: those assignments, access key ids, long hexadecimal strings, and bare copies of
the assigned values. Their hashes are then counted over the whole corpus by distinct
repositories and owners. A
value that several owners have is a copied example, as is one that two owners or more have
all over their repositories. Any other is live if some text names it or it is an access key; a hexadecimal string without a name
must look random too. Bare copies of live assigned values are reported as well.
Values themselves never leave the scan.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from audience.session import checkpoint_folder

KINDS = ("assign", "access", "hex", "value")
EXAMPLE_OWNERS = 5
#: Few owners can still copy an example all over their repositories: into this share of them on
#: average. What only one owner has counts as its own however often it is repeated.
EXAMPLE_SHARE = 0.1
#: An owner counts as having so many more repositories without the value, so that a few copies prove nothing.
DOUBT = 20
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LEAST_ASSIGNED = 6
#: Runs of the characters that an assigned value can have, and where such a run may be cut:
#: a copy can follow another name and an equals sign, or stand between dots.
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
_PARTS = (re.compile(r"[^=]+"), re.compile(r"[^.=]+"))
#: Words and short numbers, also joined by punctuation. Bare ones are ordinary text even if
#: somebody has chosen them as a password.
_ORDINARY = re.compile(r"[+/_.=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,9})(?:[+/_.=-]+|$))*")
#: Bits of the filter that holds the assigned values; more values only let more others through.
FILTER_BITS = 1 << 27
_BUCKET_BITS = 1 << 15


def _random_looking(value: str) -> bool:
    """At least 2.5 bits a character, with digits and letters, as generated values have."""
    counts = Counter(value).values()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    return entropy >= 2.5 and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def _hashed(value: str) -> int:
    return int.from_bytes(hashlib.sha256(value.rstrip(".=").encode()).digest()[:8], "big", signed=True)


def _assigned(text: str) -> list[tuple[int, int, int, str]]:
    low = text.lower()
    if not any(name in low for name in _NAMES):
        return []
    return [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_ASSIGNED]


class AssignedValues:
    """A filter that lets all assigned values through, and few others."""

    def __init__(self, buckets: dict[int, bytes]):
        self.numbers = {number: i for i, number in enumerate(sorted(buckets))}
        self.bits = b"".join(bytes(buckets[number]) for number in self.numbers)

    def __contains__(self, value: str) -> bool:
        bucket, bit = divmod(_hashed(value) % FILTER_BITS, _BUCKET_BITS)
        at = self.numbers.get(bucket)
        return at is not None and bool(self.bits[(at * _BUCKET_BITS + bit) >> 3] >> (bit & 7) & 1)


def _copies(run: str, assigned: AssignedValues) -> list[tuple[int, int, str]]:
    """``(start, end, value)`` of what may be assigned values in ``run``, each place once."""
    places = {(0, len(run))}
    if "=" in run or "." in run:
        places.update(m.span() for part in _PARTS for m in part.finditer(run))
    found = set()
    for start, end in places:
        value = run[start:end]
        if len(value) >= _LEAST_ASSIGNED and not _ORDINARY.fullmatch(value) and value in assigned:
            value = value.rstrip(".=")
            found.add((start, start + len(value), value))
    return sorted(found)


def find_candidates(text: str, assigned: AssignedValues | None = None) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, value)`` in code points, sorted by start, then end.

    Bare values are searched for if ``assigned`` is given. Those within another find are
    left to it.
    """
    found = _assigned(text)
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    if assigned is not None and assigned.numbers:
        # plain words, most of any text, are ordinary without a closer look
        runs = (run for run in set(_RUN.findall(text)) if not (run.isalpha() and (run.islower() or run.istitle())))
        copies = {run: places for run in runs if (places := _copies(run, assigned))}
        if copies:
            named = sorted((start, end) for _, start, end, _ in found)
            at = reach = 0
            bare = sorted((m.start() + s, m.start() + e, v) for m in _RUN.finditer(text) for s, e, v in copies.get(m[0], ()))
            for start, end, value in bare:
                while at < len(named) and named[at][0] <= start:
                    reach = max(reach, named[at][1])
                    at += 1
                if end > reach:
                    found.append((3, start, end, value))
    return sorted(found, key=lambda x: (x[1], x[0], x[2]))


def _spelled(found: list) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end, *_ in sorted(found, key=lambda x: (x[1], x[0])))


def _assigned_values(texts: DataFrame) -> AssignedValues:
    """The filter of all values that some row of ``texts`` assigns to a name."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = {_hashed(value) % FILTER_BITS for text in frame["text"] for *_, value in _assigned(text or "")}
            yield pd.DataFrame({"place": np.array(sorted(values), dtype=np.int64)})

    places = texts.mapInPandas(hashed, "place long").select((F.col("place") + 1).alias("place"))  # Spark's buckets begin at 1
    buckets = places.groupBy((F.bitmap_bucket_number("place") - 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    return AssignedValues({row["bucket"]: row["bits"] for row in buckets.collect()})


def _scan(frames: Iterator[pd.DataFrame], assigned: AssignedValues) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for text in frame["text"]:
            found = find_candidates(text or "", assigned)
            base = [x for x in found if x[0] < 3]
            kinds = Counter(x[0] for x in base)
            candidates = [
                {"kind": k, "start": s, "end": e, "random": _random_looking(v), "value": _hashed(v)}
                for k, s, e, v in found
            ]
            rows.append((kinds[0], kinds[1], kinds[2], hashlib.sha256(_spelled(base).encode()).hexdigest(), candidates))
        columns = zip(*rows) if rows else [[]] * 5
        yield frame.drop(columns="text").assign(**dict(zip(["n_assign", "n_access", "n_hex", "base_sha256", "candidates"], columns)))


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id", owner: str = "source",
    example_owners: int = EXAMPLE_OWNERS, example_share: float = EXAMPLE_SHARE,
) -> DataFrame:
    """Secrets of every row of ``docs``, with their verdict over the whole corpus.

    Columns: ``key``; ``n_assign``, ``n_access`` and ``n_hex``, the matches of the three
    base patterns; ``base_sha256``, the digest of their spans; ``spans``, all spans as
    kind:start:end; ``owners`` and ``repositories``, how many have the value of each span;
    ``n_live`` and ``n_example``; ``live``, the (start, end) of each live
    one; and ``text_hash``. Spans are in code points, the end excluded. A value found with
    ``example_owners`` owners is an example, and so is one found with two or more in
    ``example_share`` of their repositories, a share that doesn't grow with the corpus. Any
    other is live if it is assigned to a name somewhere, is an access key or looks random.
    Null texts have no secrets; a null owner or repository counts as one of its own.
    Rows that repeat a key are judged separately.
    """
    checkpoint_folder(docs.sparkSession)
    assigned = _assigned_values(docs.select(F.col(text).alias("text")))
    columns = [F.col(key).alias("id"), F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner")]
    found = (
        docs.select(*columns, F.monotonically_increasing_id().alias("row"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
        .mapInPandas(
            lambda frames: _scan(frames, assigned),
            "id long, repository string, owner string, row long, text_hash long, n_assign long, n_access long, n_hex long, base_sha256 string, "
            "candidates array<struct<kind int, start long, end long, random boolean, value long>>",
        )
        .checkpoint()
    )
    single = found.where(F.size("candidates") > 0).select("row", "repository", "owner", F.inline("candidates"))
    own_repositories = found.groupBy(F.col("owner").alias("holder")).agg(F.approx_count_distinct("repository").alias("all_repositories"))
    verdicts = (
        single.groupBy("value", "owner", "repository").agg(F.min("kind").alias("kind"))
        .groupBy("value", "owner").agg(F.min("kind").alias("kind"), F.count("*").alias("repositories"))
        .join(own_repositories, F.col("owner").eqNullSafe(F.col("holder")))
        .groupBy("value").agg(
            F.min("kind").alias("first_kind"), F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
            F.avg(F.col("repositories") / (F.col("all_repositories") + DOUBT)).alias("share"),
        )
        .where("first_kind < 3")  # bare values count only where some text gives them a name
        .withColumn("example", (F.col("owners") >= example_owners) | ((F.col("owners") > 1) & (F.col("share") >= example_share)))
    )
    live = ((F.col("first_kind") < 2) | F.col("random")) & ~F.col("example")
    spelled = F.concat_ws(":", F.element_at(F.lit(list(KINDS)), F.col("kind") + 1), "start", "end")
    judged = (
        single.select("row", "value", "kind", "start", "end", "random").join(verdicts, "value")
        .where((F.col("kind") < 3) | live)
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "kind", spelled.alias("span"), "owners", "repositories"))).alias("spans"),
            F.count_if(live).alias("n_live"),
            F.count_if("example").alias("n_example"),
            F.array_sort(F.collect_list(F.when(live, F.struct("start", "end")))).alias("live"),
        )
    )
    none = F.array().cast("array<long>")
    return found.join(judged, "row", "left").select(
        F.col("id").alias(key), "n_assign", "n_access", "n_hex", "base_sha256",
        F.coalesce(F.array_join("spans.span", ","), F.lit("")).alias("spans"),
        F.coalesce("spans.owners", none).alias("owners"), F.coalesce("spans.repositories", none).alias("repositories"),
        F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
        F.coalesce("n_example", F.lit(0)).cast("long").alias("n_example"),
        "live", "text_hash",
    )


@F.pandas_udf(StringType())
def _masked(text: pd.Series, spans: pd.Series) -> pd.Series:
    def mask(value: str, found) -> str:
        parts, at = [], 0
        for span in found:
            if span["end"] > at:
                parts += [value[at : max(at, span["start"])], MASK] if span["start"] >= at else []
                at = span["end"]
        return "".join([*parts, value[at:]])

    return pd.Series([t if s is None or t is None else mask(t, s) for t, s in zip(text, spans)], dtype=object)


def mask_secrets(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every live secret of ``found`` replaced by a mark.

    Each row is masked by what was found in its own text, also where keys are null or repeated.
    """
    live = (
        found.where("n_live > 0").select(F.col(key).alias("_found"), F.col("text_hash").alias("_hash"), F.col("live").alias("_live"))
        .dropDuplicates(["_found", "_hash"])
    )
    joined = docs.join(live, F.col(key).eqNullSafe(F.col("_found")) & (F.xxhash64(text) == F.col("_hash")), "left")
    masked = F.when(F.col("_live").isNull(), F.col(text)).otherwise(_masked(F.col(text), F.col("_live")))
    return joined.withColumn(text, masked).select(docs.columns)
