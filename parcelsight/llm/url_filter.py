"""URL rules for hosts and paths, matched by a sort-merge range join.

A host's labels in reverse order make a key under which a domain and all its subdomains
are neighbours, so each rule covers one interval of keys. Pages and rules are sorted
together and swept once: a stack holds the rules whose interval is open, nested as the
domains are, and each page only looks at that stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .splitters import range_bounds, sampled_splitters

NO_RULE = "allow"  # the verdict on a url that no rule fits


def url_parts(url: str) -> tuple:
    """Columns host and path. The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z in lower case; the path follows it up to ``?``, ``#`` or the end. Both are empty
    for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def reversed_host(host) -> F.Column:
    """``www.example.com`` as ``com.example.www.``; sorts a domain right before its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", page_id: str = "page_id") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains, if the
    page's path starts with the rule's. The rule with the longest host and path together
    wins, then the longer host, then the smaller verdict. Where none fits, ``rule`` is null
    and the verdict ``allow``. Rules with a null are skipped, repeated rules count once, and
    repeated pages each return. Columns of ``pages`` with the new names are replaced.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    made = ("host", "path", "rule", "verdict")
    rest = [c for c in pages.columns if c not in made]
    host, path = url_parts(url)
    rows = pages.select(F.struct(*rest).alias("row"), host.alias("host"), path.alias("path"),
                        F.xxhash64(page_id, url).alias("spread")).withColumn("key", reversed_host(F.col("host")))
    splitters = sampled_splitters(rows, "key", None, ranges, ["spread"])

    @F.arrow_udf("int")
    def page_range(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # A host that fills several ranges is a repeated boundary; its pages are spread over them.
        for keys, spread in batches:
            bounds = [range_bounds(splitters, k.as_py()) for k in keys]
            yield pa.array([low + s % (high - low + 1) for (low, high), s in zip(bounds, spread.to_pylist())], pa.int32())

    @F.arrow_udf("struct<low:int,high:int>")
    def rule_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:  # '/' follows '.', so key[:-1] + '/' ends the interval
            bounds = [(range_bounds(splitters, k)[0], range_bounds(splitters, k[:-1] + "/")[1]) for k in keys.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([b[0] for b in bounds], pa.int32()),
                                              pa.array([b[1] for b in bounds], pa.int32())], ["low", "high"])

    known = (rules.select("host", "path", "verdict").dropna().distinct().withColumn("key", reversed_host(F.col("host")))
             .withColumn("span", rule_ranges("key"))
             .select(F.explode(F.sequence("span.low", "span.high")).alias("range"), "key", F.lit(0).alias("kind"),
                     F.lit(None).cast(rows.schema["row"].dataType).alias("row"), "host", "path", "verdict"))
    dealt = rows.select(page_range("key", "spread").alias("range"), "key", F.lit(1).alias("kind"), "row", "host", "path",
                        F.lit(None).cast("string").alias("verdict"))
    # Rules sort before the pages of the same key.
    both = dealt.union(known).repartition(ranges, "range").sortWithinPartitions("range", "key", "kind")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, list]] = []  # open intervals: key, and the rules of that host
        now = None
        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns))
            at, rule, verdict = [], [], []
            for i, (r, key, kind, h, p, v) in enumerate(zip(*(column[c].to_pylist() for c in
                                                              ("range", "key", "kind", "host", "path", "verdict")))):
                if r != now:
                    stack, now = [], r
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not kind:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((h, p, v))
                    continue
                fits = [(-len(a) - len(b), -len(a), c, a + b) for _, found in stack for a, b, c in found if p.startswith(b)]
                best = min(fits, default=(0, 0, NO_RULE, None))
                at.append(i)
                rule.append(best[3])
                verdict.append(best[2])
            at = pa.array(at, pa.int64())
            yield pa.record_batch([column["row"].take(at), column["host"].take(at), column["path"].take(at),
                                   pa.array(rule, pa.string()), pa.array(verdict, pa.string())], ["row", *made])

    kind = rows.schema["row"].dataType.simpleString()
    out = both.mapInArrow(sweep, f"row {kind}, host string, path string, rule string, verdict string")
    return out.select(*[F.col("row").getField(c).alias(c) for c in rest], *made)
