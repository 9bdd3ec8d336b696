"""Allow and block rules for URLs, matched by a sort-merge range join.

Hosts are turned around label by label ("www.example.com" becomes
"com.example.www."), so that a rule's host and all its subdomains form one
interval of keys, and the intervals of rules nest.  URLs and rules are dealt
to tasks by ranges of this key; a rule goes to every range that its interval
meets.  Each task sweeps its URLs in key order and keeps the rules whose
interval is open on a stack; on it the longest rule that the path also fits
decides.  Neither the URLs nor the rules are ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetry.llm.columns import range_ids, shuffle_parts

#: Sorts after every key that continues a host key: labels hold no such character.
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on every URL, one row per row of ``pages``.

    ``rules`` has ``host``, ``path`` (a prefix, with its first slash) and
    ``verdict``; rules with a null are ignored, and of equal rules that differ
    in verdict "block" wins over "allow".  Returns ``page_id`` (the key),
    ``host``, ``path``, ``rule`` (host and path of the longest rule that fits,
    else null) and ``verdict`` (``default`` where no rule fits).  A null URL or
    one without ``://`` has an empty host and path, which no rule fits.  Other
    columns are not returned.
    """
    urls = pages.select(F.col(key).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # The pages of one host spread over several ranges: a hash of the page follows the host.
    urls = urls.withColumn("at", F.concat(host_key(F.col("host")), F.lit("\x00"), F.hex(F.xxhash64("page_id", "path"))))
    parts = shuffle_parts(pages)
    part_of = range_ids(urls, "at", parts)

    wanted = rules.filter("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    opening = host_key(F.col("host"))
    dealt = wanted.select(
        F.explode(F.sequence(part_of(opening), part_of(F.concat(opening, F.lit(_LAST))))).alias("part"),
        F.lit(None).cast(urls.schema["page_id"].dataType).alias("page_id"), "host", "path", opening.alias("at"), "verdict",
    )
    rows = urls.select(part_of(F.col("at")).alias("part"), "*", F.lit(None).cast("string").alias("verdict")).unionByName(dealt)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, str, dict[str, str]]] = []
        for batch in batches:
            page_ids, hosts, paths, keys, verdicts = (batch.column(i) for i in range(5))
            kept, found = [], []
            for i, (host, path, at, verdict) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), keys.to_pylist(), verdicts.to_pylist())):
                while stack and not at.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is None:
                    kept.append(i)
                    found.append(_longest(stack, path))
                elif stack and stack[-1][0] == at:
                    stack[-1][2][path] = verdict
                else:
                    stack.append((at, host, {path: verdict}))
            taken = pa.array(kept, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [page_ids.take(taken), hosts.take(taken), paths.take(taken), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] or default for f in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    return (
        rows.repartitionById(parts, "part").sortWithinPartitions("at", F.col("verdict").isNull()).drop("part")
        .mapInArrow(sweep, f"page_id {urls.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    )


def _longest(stack: list[tuple[str, str, dict[str, str]]], path: str) -> tuple[str | None, str | None]:
    """The longest open rule whose path begins the given one, and its verdict."""
    best: tuple[int, str | None, str | None] = (0, None, None)
    for _, host, rules in stack:
        for size in {len(p) for p in rules}:
            prefix = path[:size]
            if len(prefix) == size and prefix in rules and len(host) + size >= best[0]:
                best = (len(host) + size, host + prefix, rules[prefix])
    return best[1:]
