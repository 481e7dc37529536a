"""The `warc` Spark data source, for WARC archives on any file system that PyArrow supports."""

import operator
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zellige.llm.warc_records import encode_record, scan_records

# Headers with dedicated columns. All others go in the `headers` map, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
# HTTP message blocks are split into `http_head` (up to and including the blank line) and `payload`.
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string,string>",
    "http_head": "binary",
    "payload": "binary",
    "file": "string",
}

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


class WarcSource(source.DataSource):
    """Reads `.warc` and `.warc.gz` files under a path, and appends new archives to a path.

    Read options are `partitionBytes`, the size limit for packing small files into one partition, and
    `pushFilters`. Spark 4.1 reuses the last pushed filters for all later queries on a loaded Python source,
    so enable `pushFilters` only when the load is always filtered the same way, as in `read_warc`. Write
    options are `fileBytes`, the size at which a task rolls over to a new file, and `compressionLevel`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 128 << 20))
        pushdown_enabled = self.options.get("pushFilters", "false").lower() == "true"
        return WarcReader(
            _to_absolute_path(self.options["path"]),
            schema,
            partition_bytes,
            pushdown_enabled,
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are never overwritten; use the mode 'append'")
        file_bytes = self.options.get("fileBytes", 256 << 20)
        level = self.options.get("compressionLevel", 1)
        return WarcWriter(
            _to_absolute_path(self.options["path"]), int(file_bytes), int(level)
        )


@dataclass
class WarcReader(source.DataSourceReader):
    """Applies pushed filters to record headers, and reads a matching record's block only if the schema needs it."""

    path: str
    schema: StructType
    partition_bytes: int
    takes_filters: bool = False
    filters: Sequence[source.Filter] = ()

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.filters = [
            condition
            for condition in filters
            if self.takes_filters and _is_header_filter(condition)
        ]
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> list[source.InputPartition]:
        """Pack whole files into partitions, largest first. Only the start of a file is a known record boundary."""
        file_system, root = _resolve_filesystem(self.path)
        archives = [file_system.get_file_info(root)]
        if not archives[0].is_file:
            file_infos = file_system.get_file_info(
                fs.FileSelector(root, recursive=True)
            )
            archives = [
                file
                for file in file_infos
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        groups, group_bytes = [[]], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > self.partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [source.InputPartition(group) for group in groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for path in partition.value:
            for row in self._read_file(path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_file(self, path: str) -> Iterator[dict]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        with BufferedReader(
            _resolve_filesystem(self.path)[0].open_input_file(path), 1 << 20
        ) as file:
            try:
                for headers, read_block in scan_records(file):
                    row = {
                        column: headers.pop(name.lower(), None)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        headers=headers,
                        file=path,
                    )
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield (
                            row | _split_block(read_block(), row["content_type"])
                            if needs_block
                            else row
                        )
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"cannot read the archive {path}: {error}") from error


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Writes temporary `.open` files, which readers ignore, and renames those of one attempt per task on commit."""

    path: str
    file_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, root = _resolve_filesystem(self.path)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (self._encode(row) for rows in slices for row in rows.to_pylist())
        paths = []
        for first_member in members:
            file_system.create_dir(root)
            paths.append(f"{root}/part-{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{paths[-1]}.open", compression=None, buffer_size=1 << 20
            ) as file:
                file.write(first_member)
                while file.tell() < self.file_bytes and (member := next(members, None)):
                    file.write(member)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, root = _resolve_filesystem(self.path)
        file_system.create_dir(root)
        for path in (path for message in messages for path in message.paths):
            file_system.move(f"{path}.open", path)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, _ = _resolve_filesystem(self.path)
        for path in (path for message in messages if message for path in message.paths):
            file_system.delete_file(f"{path}.open")

    def _encode(self, row: dict) -> bytes:
        headers = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        }
        if not headers.keys() >= {"WARC-Type", "WARC-Record-ID", "WARC-Date"}:
            raise ValueError("every record needs a record_type, a record_id and a date")
        for name, value in row.get("headers") or ():
            if value is not None and name.lower() != "content-length":
                headers[name] = value
        return encode_record(
            headers,
            (row.get("http_head") or b"") + (row.get("payload") or b""),
            self.level,
        )


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (*_COMPARISONS, source.IsNull, source.IsNotNull)
    return is_supported and ".".join(condition.attribute) in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _split_block(block: bytes, content_type: str | None) -> dict[str, bytes | None]:
    if not (content_type or "").lower().startswith("application/http"):
        return {"http_head": None, "payload": block}
    head, blank_line, payload = block.partition(b"\r\n\r\n")
    if b"\n\n" in head:
        head, blank_line, payload = block.partition(b"\n\n")
    return {"http_head": head + blank_line, "payload": payload}


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded, `s3a` for S3) to a PyArrow file system and path."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
