"""Crawl a file system on the executors to build a file listing.

Spark's `binaryFile` source is unsuitable: it skips empty files and names that start with `_` or
`.`, treats brackets as glob patterns, loads each file into memory and fails on unreadable files.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from duewatch.operators.fingerprints import FILE_KEY, list_expected_paths
from duewatch.operators.row_streams import map_row_streams

_LISTING_SCHEMA = "company_id bigint, path string, crawl_no int, is_dir boolean, readable boolean, sha256 string"
_READ_CHUNK_BYTES = 1 << 20


def crawl_files(manifest: DataFrame, root: str, crawl_no: int) -> DataFrame:
    """List a manifest's files and their directories, and hash the files.

    This is the file system counterpart of `hash_crawled_files`, which reads from a table.

    Manifest paths are resolved under `root`, either a directory mounted on all executors or a URI
    that Arrow can open. A `{company_id}` placeholder in it is replaced with the company ID. Files
    are streamed, so any size is supported, and unreadable files are listed with a null hash. The
    result is lazy; materialize it before reuse, since files can change between reads.
    """
    num_tasks = manifest.sparkSession.sparkContext.defaultParallelism
    paths = (
        list_expected_paths(manifest)
        .select(*FILE_KEY)
        .repartition(num_tasks, *FILE_KEY)
        .distinct()
    )
    return map_row_streams(
        paths, partial(_crawl_paths, root, crawl_no), _LISTING_SCHEMA
    )


def _crawl_paths(root: str, crawl_no: int, paths: Iterable[tuple]) -> Iterator[tuple]:
    resolve_uri = lru_cache(fs.FileSystem.from_uri)
    for company_id, path in paths:
        file_system, base_path = resolve_uri(
            root.replace("{company_id}", str(company_id))
        )
        full_path = f"{base_path.rstrip('/')}/{path.lstrip('/')}"
        try:
            file_type = file_system.get_file_info(full_path).type
            digest = (
                _hash_file(file_system, full_path)
                if file_type == fs.FileType.File
                else None
            )
        except (OSError, pa.ArrowInvalid):
            file_type, digest = fs.FileType.Unknown, None
        if file_type != fs.FileType.NotFound:
            yield company_id, path, crawl_no, file_type == fs.FileType.Directory, bool(
                digest
            ), digest


def _hash_file(file_system: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()
