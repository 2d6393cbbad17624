"""Read and write WARC 1.1 web archives, compressed per record with a shared Zstandard dictionary.

Each file starts with a skippable frame containing the dictionary, followed by one frame per record.
This allows random access to a record by offset, with a compression ratio close to that of a solid
archive.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendloom.llm.tables import hash_bucket, get_num_buckets, settle
from lendloom.session import get_shuffle_partitions
from lendloom.sources.paths import qualify_path

# Magic number of the skippable frame that the WARC Zstandard profile reserves for a dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_ZSTANDARD_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_ROWS = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 64 << 20,
    dictionary_bytes: int = 64 << 10,
    dictionary_records: int = 1_000,
    compression_level: int = 3,
    sample_bytes: int = 8_192,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC files in a new directory and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written
    as the response and the others as revisits without a body. Each file holds about ``file_bytes``
    of payload. The dictionary is trained on at most ``dictionary_records`` records, with payloads
    truncated to ``sample_bytes``, which only affects compression. If there are too few records to
    train on, files have no dictionary. The index lists each record's ``file``, ``offset`` and
    ``length``, and is committed to the ``index`` subdirectory once all files are complete. A retried
    task overwrites the same files.

    A null html becomes an empty payload, and archived payloads are not truncated. The header for a
    null url or id is omitted, and a row with a null id is always a response. Whitespace and control
    characters in a url are percent-encoded. Duplicate rows are each written, with the same record
    type. Other columns are ignored, and empty input produces no archives and an empty index.
    """
    spark = pages.sparkSession
    payload = coalesce(pages["html"].cast("string"), lit("")).cast("binary")
    payloads_df = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        pages["url"].cast("string").alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    join_keys = ["page_id", "payload_digest"]
    digests = settle(payloads_df.select(*join_keys, "payload_bytes"))
    num_rows, total_bytes = digests.agg(count("*"), F.sum("payload_bytes")).first()
    dedup_candidates = (
        digests.where(col("payload_bytes") >= min_revisit_bytes)
        .select(join_keys)
        .distinct()
    )
    digest_groups = dedup_candidates.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("pages")
    )
    originals = settle(digest_groups.where("pages > 1").drop("pages"))
    revisits = dedup_candidates.join(originals, "payload_digest").where(
        "page_id > refers_to"
    )

    warc_date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    sample_df = payloads_df.where(
        hash_bucket(get_num_buckets(num_rows, dictionary_records), "page_id", "url")
        == 0
    )
    sample_df = sample_df.withColumn("payload", substring("payload", 1, sample_bytes))
    sample_pages = (
        sample_df.limit(dictionary_records).toArrow().sort_by("page_id").to_pylist()
    )
    dictionary = _train_dictionary(
        [_serialize_record(page, warc_date) for page in sample_pages], dictionary_bytes
    )
    output_uri = qualify_path(spark, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_file(
            iter(batches), output_uri, dictionary, warc_date, compression_level
        )

    num_files = max(
        get_num_buckets(total_bytes, file_bytes),
        min(num_rows, spark.sparkContext.defaultParallelism),
    )
    records = payloads_df.repartition(num_files, *join_keys).join(
        revisits.hint("shuffle_hash"), join_keys, "left"
    )
    index = records.sortWithinPartitions(*join_keys, "url").mapInArrow(
        write_partition, "page_id long, file string, offset long, length long"
    )
    index.write.parquet(f"{output_dir}/index")
    return spark.read.schema(index.schema).parquet(f"{output_dir}/index")


def read_archives(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc.zst`` files in a directory, returning one row per response or revisit.

    The columns are ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` and, if ``payloads`` is true, ``payload``, which is null for revisits. A response's
    size and digest are recomputed on read, and a digest that differs from its header raises an error.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _to_record_batches(parse_archive(content.as_py()), schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(archive_dir)
    )
    return files_df.select("content").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def fetch_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records referenced by the given index rows, with the ``read_archives`` schema.

    Only each file's dictionary and the requested frames are read, so the cost scales with the number
    of entries rather than the archive size. Entries with a null ``file``, ``offset`` or ``length``
    are ignored, and duplicates are fetched once. Other columns are ignored, and an empty index
    produces an empty result.
    """
    spark = index.sparkSession
    archive_uri = qualify_path(spark, archive_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        fs, root = FileSystem.from_uri(archive_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for file_name, file_entries in groupby(entries, lambda entry: entry["file"]):
            with fs.open_input_file(f"{root}/{file_name}") as file:
                decompressor = _load_decompressor(file)
                for entry in file_entries:
                    frame = file.read_at(entry["length"], entry["offset"])
                    yield from _parse_frames(io.BytesIO(frame), decompressor)

    byte_ranges = index.select("file", "offset", "length").dropna().distinct()
    partitioned_df = byte_ranges.repartition(get_shuffle_partitions(spark), "file")
    return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def parse_archive(content: bytes) -> Iterator[dict]:
    """Parse the response and revisit records of one archive file."""
    source = io.BytesIO(content)
    return _parse_frames(source, _load_decompressor(source))


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(records, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _load_decompressor(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume a file's dictionary, which may be absent or compressed, and return a decompressor."""
    if source.read(4) != struct.pack("<I", DICTIONARY_FRAME_MAGIC):
        source.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = source.read(struct.unpack("<I", source.read(4))[0])
    if dictionary.startswith(_ZSTANDARD_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _parse_frames(
    source: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[dict]:
    frame_reader = decompressor.stream_reader(source, read_across_frames=True)
    stream = io.BufferedReader(frame_reader)
    while stream.readline():
        header = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(header["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"The record {header.get('warc-record-id')} is cut short.")
        if header["warc-type"] in ("response", "revisit"):
            yield _parse_record(header, block)


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_record(header: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    algorithm, _, expected_digest = header.get("warc-payload-digest", "").partition(":")
    if header["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
        if algorithm == "sha256" and expected_digest != digest:
            raise ValueError(
                f"The payload of {header.get('warc-record-id')} is damaged."
            )
    else:
        size = _fields(http_header.split(b"\r\n")).get("content-length")
        digest = expected_digest
        payload = None
    int_fields = {
        "page_id": header.get("warc-page-id"),
        "payload_bytes": size,
        "refers_to": header.get("warc-refers-to-page-id"),
    }
    return {
        **{
            name: None if value is None else int(value)
            for name, value in int_fields.items()
        },
        "url": header.get("warc-target-uri"),
        "record_type": header["warc-type"],
        "payload_digest": digest,
        "payload": payload,
    }


def _serialize_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a WARC record. Revisits keep the HTTP header, which has the payload size."""
    digest = page["payload_digest"]
    original_id = page.get("refers_to")
    url = page["url"]
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    ).encode() + (page["payload"] if original_id is None else b"")
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
        fields["WARC-Refers-To-Page-ID"] = original_id
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _train_dictionary(records: list[bytes], dictionary_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, records, k=1_024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_file(
    batches: Iterator[pa.RecordBatch],
    output_uri: str,
    dictionary: bytes,
    warc_date: str,
    compression_level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file, yielding index entries, and rename it when complete."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, output_dir = FileSystem.from_uri(output_uri)
    if isinstance(fs, LocalFileSystem):
        fs.create_dir(output_dir)
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"
    temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}"
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        compression_level, zstd_dict, write_checksum=True
    )
    with fs.open_output_stream(temp_path, compression=None) as file:
        if dictionary:
            compressed_dict = zstandard.compress(dictionary)
            file.write(
                struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed_dict))
                + compressed_dict
            )
        for batch in chain([first_batch], batches):
            byte_ranges = {"offset": [], "length": []}
            for start in range(0, len(batch), _BATCH_ROWS):
                for page in batch.slice(start, _BATCH_ROWS).to_pylist():
                    byte_ranges["offset"].append(file.tell())
                    byte_ranges["length"].append(
                        file.write(
                            compressor.compress(_serialize_record(page, warc_date))
                        )
                    )
            index_entries = {
                "page_id": batch["page_id"],
                "file": [file_name] * len(batch),
                **byte_ranges,
            }
            yield pa.record_batch(index_entries)
    fs.move(temp_path, f"{output_dir}/{file_name}")
