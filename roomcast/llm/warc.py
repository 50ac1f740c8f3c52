"""WARC archives: write them with Spark's text writer, read them with a Python data source.

The reader plans one partition per archive file, takes comparisons on the record
type and other headers into the scan, and parses the headers of a record first: the
payload of a record that is filtered out, or that nobody asks for, is skipped, not decoded.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from roomcast.llm.common import broadcast_if_small, let, read_input, staged
from roomcast.session import new_run_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Output columns that hold one header each.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "payload_length": "X-Payload-Length"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"


class WarcSource(DataSource):
    """``spark.read.format("warc").option("path", folder)``; option ``payload=false`` leaves payloads null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], str(self.options.get("payload", "true")).lower() != "false")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, set[str]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality and IN on header columns; Spark applies the rest."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((HEADERS[f.attribute[0]].lower(), {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        files = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        return [InputPartition(f.path) for f in files
                if f.type == pafs.FileType.File and f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        if partition is None or partition.value is None:      # an empty folder has no file to read
            return
        with fs.open_input_stream(partition.value, buffer_size=1 << 20) as stream:
            for headers, body in records(io.BufferedReader(stream, 1 << 20), self.wanted, self.payload):
                yield (*(headers.get(h.lower()) for h in HEADERS.values()), body)


def records(stream: io.BufferedIOBase, wanted: list[tuple[str, set[str]]] = (), payload: bool = True,
            ) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers (names in lower case) and payload of each record whose headers have one of the wanted values.

    The payload is the HTTP body of a response and null for a revisit.  A record that ends early is an error.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        left = int(headers["content-length"])
        keep = all(headers.get(h) in values for h, values in wanted)
        if keep and payload and headers.get("warc-type") == "response":
            block = stream.read(left)
            if len(block) < left:
                raise ValueError("the archive ends within a record")
            yield headers, block.partition(b"\r\n\r\n")[2]
            continue
        while left:
            skipped = len(stream.read(min(left, 1 << 20)))
            if not skipped:
                raise ValueError("the archive ends within a record")
            left -= skipped
        if keep:
            yield headers, None


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits make four characters."""
    letter = lambda n, by: F.substring(F.lit(BASE32), F.pmod(F.floor(n / by), F.lit(32)).cast("int") + 1, F.lit(1))
    letters = lambda part: F.concat(*[letter(part, by) for by in (32768, 1024, 32, 1)])
    return let(F.sha1(data), lambda digest: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: let(
        F.conv(F.substring(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("long"), letters)), ""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Write one record per page into gzip-compressed archives below ``path``.

    Of pages with equal bodies of at least ``min_revisit_bytes``, the one with the largest id becomes a response and
    the others revisit it without a body.  A null body counts as empty, a null URL gives no URL header; line breaks
    in a URL become spaces.  Ids must be unique and not null.  Spark commits the files, so a lost task leaves no half record.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"))
    digests = staged(pages.select("id", base32_sha1(F.col("body").cast("binary")).alias("digest"),
                                  F.octet_length("body").alias("bytes")), "warc")
    kept = digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(broadcast_if_small(staged(kept, "warc")), "digest").where("id != refers_to")
    revisits = staged(revisits.select("id", "refers_to"), "warc")
    rows = pages.join(broadcast_if_small(revisits), "id", "left")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("body").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "body")).otherwise(http)
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("body").cast("binary")))),
        header("X-Payload-Length", F.octet_length("body").cast("string")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(F.col("refers_to").isNotNull(), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``; filters on header columns reach the scan."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and say for each page how it is stored and what its payload is."""
    path = new_run_dir(spark, "archives")
    write_archives(read_input(spark, data_dir, "pages"), path)
    stored = read_archives(spark, path)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    is_response = F.col("record_type") == "response"
    return stored.select(
        page("record_id").alias("page_id"),
        F.when(is_response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(is_response, base32_sha1(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(~is_response, page("refers_to")).alias("refers_to"))
