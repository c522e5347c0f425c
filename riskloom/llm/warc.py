"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only emits candidates: each offset that parses as a record, with the offset of the next one. The
real records are those reachable from byte 0, which pointer jumping finds in a number of iterations
logarithmic in the file size. The reader shuffles only offsets, never payloads.
"""

import contextlib
import functools
import gzip
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import aliased_columns, over
from riskloom.llm.frames import SLICE_BYTES
from riskloom.llm.warc_format import (
    BLANK_LINE,
    ArchiveSplit,
    resolve_filesystem,
    parse_headers,
    payload_digest,
    render_record,
)
from riskloom.sources.files import Location
from riskloom.sources.tables import materialize
from riskloom.sources.workspace import get_shuffle_parallelism, get_task_slots

SPLIT_BYTES = 8 << 20
RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, url string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records that refer to it. The
    ``Page-Id`` and ``Refers-To-Page-Id`` headers hold the ids. Null html becomes an empty payload,
    a null url becomes ``about:blank``, and a null id ranks lowest. Duplicate rows are written as
    identical records. Other columns are ignored.

    ``output_dir`` must be new or empty, and on a file system that PyArrow supports. Each task
    writes one archive to a temporary file and renames it on completion, so retries are idempotent.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.children():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page.as_py() for batch in batches for page in batch.to_struct_array())
        if (first_row := next(rows, None)) is None:
            return
        file_system, fs_path = resolve_filesystem(output_dir)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc" + (
            ".gz" if compress else ""
        )
        temp_path = f"{fs_path}/.{uuid.uuid4().hex}"
        count = 0
        with file_system.open_output_stream(
            temp_path, None, buffer_size=SLICE_BYTES
        ) as archive:
            for page in itertools.chain([first_row], rows):
                record = _render_page_record(date=date, **page)
                archive.write(gzip.compress(record, 4, mtime=0) if compress else record)
                count += 1
        file_system.move(temp_path, f"{fs_path}/{file_name}")
        yield pa.record_batch({"records": [count]})

    counts_df = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    return counts_df.selectExpr("coalesce(sum(records), 0)").first()[0]


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the id of the page that each duplicate refers to. The join key is salted to avoid skew."""
    salted_df = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).selectExpr(
        "*",
        "unhex(sha2(payload, 256)) AS content",
        f"pmod(xxhash64(page_id), {get_shuffle_parallelism(pages.sparkSession)}) AS salt",
    )
    duplicates_df = (
        salted_df.where(f"length(payload) >= {min_bytes}")
        .groupBy("content", "salt")
        .agg(*aliased_columns(largest="max(page_id)", copies="count(*)"))
        .selectExpr(
            "content",
            "salt",
            f"max(largest) {over(['content'])} AS original",
            f"sum(copies) {over(['content'])} AS copies",
        )
        .where("copies > 1")
    )
    joined_df = salted_df.join(
        materialize(duplicates_df, "copied-payloads"), ["content", "salt"], "left"
    )
    return joined_df.selectExpr(
        "page_id", "url", "payload", "nullif(original, page_id) AS original"
    )


def _render_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    digest = payload_digest(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id} {digest} {date}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None:
        return render_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-Id": original,
    }
    return render_record(fields | revisit_fields, http_header)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the WARC archives at ``path`` into a DataFrame with schema ``RECORD_SCHEMA``.

    Archives may be uncompressed or gzipped per record. Header names are lowercased. ``payload``
    excludes any HTTP header. ``payload_digest`` is computed from the payload, except for revisit
    records, which keep their declared digest. If the next record in a file cannot be parsed, the
    job fails or, when ``strict`` is false, a final row of type ``damaged`` reports the offset.
    Empty files produce no records.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    split_count_expr = f"ceil(length / {split_bytes})"
    total_splits, max_splits = files.selectExpr(
        f"sum({split_count_expr})", f"max({split_count_expr})"
    ).first()
    if not total_splits:
        return spark.createDataFrame([], RECORD_SCHEMA)
    num_partitions = min(
        total_splits, max(2 * get_task_slots(spark), total_splits // 16)
    )

    def to_split_ranges(starts: DataFrame) -> DataFrame:
        stop_expr = (
            f"least((start DIV {split_bytes} + 1) * {split_bytes}, length) AS stop"
        )
        return starts.selectExpr("path", "start", stop_expr).repartition(
            num_partitions, "path", "start"
        )

    splits = files.selectExpr(
        "*", f"explode(sequence(0, length - 1, {split_bytes}L)) AS start"
    )
    links = to_split_ranges(splits).mapInArrow(
        _link_candidate_records, "path string, start bigint, target bigint"
    )
    entry_offsets = _find_reachable_offsets(
        files.selectExpr("*", "0L AS start"), links, max_splits
    )
    read_partition = functools.partial(
        _read_record_batches, to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA)), strict
    )
    return to_split_ranges(entry_offsets).mapInArrow(read_partition, RECORD_SCHEMA)


def _link_candidate_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each candidate record in a split to its first successor outside the split.

    Links within a split need no shuffle, so they are resolved here, in reverse offset order.
    """
    for split in (row for batch in batches for row in batch.to_pylist()):
        with contextlib.closing(ArchiveSplit(**split)) as archive:
            successors = {
                offset: archive.successor(offset) for offset in archive.magic_offsets()
            }
        exit_offsets = {}
        for offset, successor in reversed(successors.items()):
            if successor is not None and (
                successor >= split["stop"] or successor in exit_offsets
            ):
                exit_offsets[offset] = exit_offsets.get(successor, successor)
        yield pa.record_batch(
            {
                "path": pa.repeat(split["path"], len(exit_offsets)),
                "start": pa.array(exit_offsets.keys(), pa.int64()),
                "target": pa.array(exit_offsets.values(), pa.int64()),
            }
        )


def _find_reachable_offsets(
    reachable: DataFrame, links: DataFrame, max_splits: int
) -> DataFrame:
    """Return the offsets reachable from the given starts, across up to ``max_splits`` splits.

    Each pointer-jumping iteration adds the targets of all offsets reached so far, then self-joins
    the links to double the number of hops they span.
    """
    for _ in range((max_splits - 1).bit_length()):
        links = materialize(links, "record-links")
        next_offsets = reachable.join(links, ["path", "start"]).where("target < length")
        reachable = materialize(
            reachable.union(next_offsets.select("path", "length", "target")), "entries"
        )
        second_hops = links.selectExpr("path", "start AS target", "target AS beyond")
        two_hop_links = links.join(second_hops, ["path", "target"])
        links = two_hop_links.selectExpr("path", "start", "beyond AS target")
    return reachable


def _read_record_batches(
    schema: pa.Schema, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        for record in _read_split(strict=strict, **split):
            rows.append(record)
            buffered_bytes += len(record["payload"]) + 1024
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_split(path: str, start: int, stop: int, strict: bool) -> Iterator[dict]:
    """Yield the records in a split. ``start`` must be a confirmed record boundary."""
    with contextlib.closing(ArchiveSplit(path, start, stop)) as archive:
        while start < stop:
            location, chunks = {"path": path, "offset": start}, []
            end = archive.successor(start, chunks)
            headers, body = parse_headers(b"".join(chunks))
            block, content_length = body.removesuffix(BLANK_LINE), headers.get(
                "content-length", ""
            )
            if (
                end is None
                or not content_length.isdecimal()
                or int(content_length) != len(block)
            ):
                if strict:
                    raise ValueError(
                        f"{path} has no single whole record at byte {start}"
                    )
                yield location | {"record_type": "damaged", "payload": b""}
                if end is None:
                    return
            else:
                yield location | _record_to_row(headers, block)
            start = end


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = parse_headers(block) if is_http else ({}, block)
    record_type = headers.get("warc-type")
    declared_digest = headers.get("warc-payload-digest")
    return {
        "record_type": record_type,
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": (
            declared_digest if record_type == "revisit" else payload_digest(payload)
        ),
    }
