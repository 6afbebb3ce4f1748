"""Sorted hash arrays in the shared folder, written by Spark tasks and memory-mapped by the workers that look keys up.

A table is split into shards by the leading bits of its 64-bit keys.  Each shard is a folder of ``.npy`` files of equal
length, sorted by ``key``.  A shard is written by one task, each file under a temporary name first, so a repeated task
replaces its own earlier files.  Workers map the files instead of loading them: memory use does not grow with the table,
and workers of one machine share the pages.  When the shared folder is not a mounted one, a worker copies each shard that
it needs to its own temporary folder first.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
from pyarrow import fs

_OPEN: dict[tuple[str, int], dict[str, np.ndarray]] = {}


def shard_bits(partitions: int) -> int:
    """Bits that give at least one shard per shuffle partition."""
    return max(1, (partitions - 1).bit_length())


def place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it that a folder's address names."""
    parsed = urlparse(folder)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parsed.path)
    return fs.FileSystem.from_uri(folder)


def save(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    system, path = place(folder)
    system.create_dir(f"{path}/{shard}", recursive=True)
    for name, values in arrays.items():
        part = f"{path}/{shard}/.{name}-{uuid.uuid4().hex}"
        with system.open_output_stream(part) as out:
            np.save(out, values)
        system.move(part, f"{path}/{shard}/{name}.npy")


def open_shard(folder: str, shard: int) -> dict[str, np.ndarray]:
    """The arrays of one shard, mapped; empty when nothing was written for it."""
    if (folder, shard) not in _OPEN:
        system, path = place(folder)
        found = system.get_file_info(fs.FileSelector(f"{path}/{shard}", allow_not_found=True))
        files = [f.path for f in found if f.base_name.endswith(".npy") and not f.base_name.startswith(".")]
        if not isinstance(system, fs.LocalFileSystem):
            own = tempfile.mkdtemp(prefix="shard-")
            for f in files:
                fs.copy_files(f, os.path.join(own, os.path.basename(f)), source_filesystem=system,
                              destination_filesystem=fs.LocalFileSystem())
            files = [os.path.join(own, os.path.basename(f)) for f in files]
        _OPEN[folder, shard] = {os.path.basename(f)[:-4]: np.load(f, mmap_mode="r") for f in files}
    return _OPEN[folder, shard]


def find(folder: str, bits: int, keys: np.ndarray):
    """Look sorted, distinct keys up.  Gives (positions in ``keys``, the shard's arrays, rows in them) for each shard
    that holds any of them; keys that are in no shard are in no result."""
    edges = np.searchsorted(keys, np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(keys))
    for shard in np.flatnonzero(np.diff(edges)):
        arrays = open_shard(folder, int(shard))
        if len(arrays.get("key", ())):
            asked = keys[edges[shard]:edges[shard + 1]]
            rows = np.minimum(np.searchsorted(arrays["key"], asked), len(arrays["key"]) - 1)
            hit = np.flatnonzero(arrays["key"][rows] == asked)
            yield edges[shard] + hit, arrays, rows[hit]
