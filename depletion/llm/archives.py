"""Web archives: pages written as WARC records, read back, and indexed by capture history.

An archive's records are in order of arrival, so each archive has an index of its own,
sorted by URL key and time. The indexes are merged as in an external sort: every task takes one
range of keys out of all sorted runs and joins them with a loser tree. The result is in
order from the first task to the last. Pages with the same content are found by the same merge, by payload digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depletion.llm.storage import arrow_rows, stored

_CRLF = "\r\n"
_END = _CRLF + _CRLF
_ID = "<urn:capture:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "file string, offset long, length long, record_type string, record_id string, refers_to string, url string, " \
          "captured_at string, payload_digest string, payload_bytes long, payload binary"


def merged_order(keys: list, starts: list[int]) -> Iterator[int]:
    """Positions of all keys in ascending order; a sorted run begins at each of ``starts``.

    Each inner node of the tree holds the run that lost there, so the next smallest key is found by
    comparisons on one path from a leaf to the top. Equal keys come in the order of their runs.
    """
    size, at, ends = len(starts), list(starts), [*starts[1:], len(keys)]

    def head(run: int) -> tuple:
        return (0, keys[at[run]], run) if at[run] < ends[run] else (1,)

    heads = [head(run) for run in range(size)]
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
    best = winners[1] if size > 1 else 0
    for _ in keys:
        yield at[best]
        at[best] += 1
        heads[best] = head(best)
        node = (best + size) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def merged(entries: DataFrame, keys: list[str]) -> DataFrame:
    """All rows in one order by ``keys``, over all partitions; the keys must not be null.

    Sorted runs are written first. They are cut at the same keys, so a frequent first key is
    spread over tasks by the further ones, and a task holds no more than its range.
    """
    runs = stored(entries.sortWithinPartitions(*keys), "runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, runs_schema)
        order = list(zip(*(table[k].to_pylist() for k in keys)))
        # A key below the one before it begins another run.
        starts = [i for i, key in enumerate(order) if not i or key < order[i - 1]]
        places = np.fromiter(merged_order(order, starts), np.int64, len(order))
        yield from table.take(places).to_batches(10_000)

    runs_schema = runs.limit(0).toArrow().schema
    return runs.repartitionByRange(*keys).mapInArrow(merge, runs.schema)


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the id of the first row with the same digest to rows in order of digest and id."""
    digest = first = None
    for batch in batches:
        firsts = []
        for d, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if d != digest:
                digest, first = d, i
            firsts.append(first)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(firsts, batch.column(1).type)], ["digest", "id", "first"])


def find_revisits(payloads: DataFrame) -> DataFrame:
    """(id, digest, refers_to) for every capture whose payload a capture with a smaller id has, too.

    ``payloads`` has the columns digest and id.
    """
    rows = merged(payloads.select("digest", "id"), ["digest", "id"])
    kind = rows.schema["id"].dataType.simpleString()
    rows = stored(rows.mapInArrow(_with_first, f"digest string, id {kind}, first {kind}"), "revisits")
    # A digest may continue from one task's range into the next: at most one for each task.
    heads = rows.where("id = first").groupBy("digest").agg(F.min("id").alias("_id"), F.count_distinct("id").alias("_n"))
    across = heads.where("_n > 1").select("digest", "_id")
    found = rows.join(F.broadcast(across), "digest", "left").select("id", "digest", F.coalesce("_id", "first").alias("refers_to"))
    return found.where("refers_to < id").distinct()


def _line(name: str, value: Column) -> Column:
    """A header line; nothing without a value. Line breaks in a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   captured_at: str | Column = "1970-01-01T00:00:00Z", smallest: int = 100,
                   file_bytes: int = 32 << 20) -> None:
    """Write one WARC record per page, in files of at most about ``file_bytes`` each.

    Of pages with the same payload of at least ``smallest`` bytes the one with the smallest id is a response, the others
    revisits without a payload of their own. A null text is an empty payload, a null URL has no header line.
    ``captured_at`` is the time of capture in WARC form, for all pages or as a column.
    """
    time = F.lit(captured_at) if isinstance(captured_at, str) else captured_at
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), time.alias("time"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    sizes = stored(rows.select("id", "digest", F.octet_length("text").alias("size")), "payloads")
    revisits = stored(find_revisits(sizes.where(F.col("size") >= smallest)), "revisits")
    mean = sizes.agg(F.avg("size")).first()[0] or 0
    rows = rows.join(revisits, ["id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
                    _line("Content-Length", F.octet_length("text")), F.lit(_CRLF))
    body = F.concat(http, F.when(again, "").otherwise(F.col("text")))
    rows = rows.select("*", body.alias("body"))
    record = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"), _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit(_ID), F.col("id"), F.lit(">"))), _line("WARC-Date", F.col("time")),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Profile", F.when(again, _PROFILE)),
        _line("WARC-Refers-To", F.concat(F.lit(_ID), F.col("refers_to"), F.lit(">"))),
        _line("Content-Type", F.lit("application/http;msgtype=response")),
        _line("Content-Length", F.octet_length("body")), F.lit(_CRLF), F.col("body"))
    # Two line breaks end every record, as the text writer ends every row.
    per_file = max(1, int(file_bytes / (mean + 500)))
    rows.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", per_file).text(path)


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split(_CRLF)[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _capture(name: str | None) -> str | None:
    return name[len(_ID):-1] if name and name.startswith(_ID) else name


def _records(name: str, data: bytes) -> Iterator[tuple]:
    """The fields of each record in a file, found by the lengths that the records state."""
    mark, start = _END.encode(), 0
    while start < len(data):
        body = data.index(mark, start) + len(mark)
        head = _headers(data[start:body - len(mark)])
        end = body + int(head["content-length"])
        payload = data.index(mark, body, end) + len(mark)
        yield (name, start, end - start, head["warc-type"], _capture(head["warc-record-id"]), _capture(head.get("warc-refers-to")),
               head.get("warc-target-uri"), head["warc-date"], head["warc-payload-digest"].partition(":")[2],
               int(_headers(data[body:payload])["content-length"]), data[payload:end])
        start = end + len(mark)


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """One row per record with its place, headers and payload; a revisit has an empty payload.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, as the record states them.
    """
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
                        ("record_id", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                        ("captured_at", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for row in _records(name, data.as_py()):
                    rows.append(row)
                    size += row[2]
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, _RECORD)


def url_key(url: Column) -> Column:
    """A URL in lower case with its host reversed, so that a site's pages are neighbours; empty for null."""
    plain = F.regexp_replace(F.lower(url), "^[a-z][a-z0-9+.-]*://(www\\.)?", "")
    host = F.regexp_extract(plain, "^[^/?#:]*", 0)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"),
                               F.substr(plain, F.length(host) + 1)), F.lit(""))


def capture_histories(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives in a folder: every capture by URL key, time and record, without payloads.

    ``payload_digest`` is computed from the payload where the record has one. The archives are read once, one file at a time in each task.
    """
    records = read_archives(spark, path)
    read = F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    entries = records.withColumn("payload_digest", read).withColumn("url_key", url_key(F.col("url"))).drop("payload")
    with arrow_rows(spark, 1):
        entries = stored(entries, "index")
    return merged(entries, ["url_key", "captured_at", "record_id"])
