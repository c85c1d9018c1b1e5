"""Sorted arrays that tasks write to the shared folder and workers map into memory.

A mapped array takes no memory of its own: the operating system loads the
pages that are looked at, and all workers of a machine share them. What lies in
a store without a local path is copied once for each executor, to the folder
that Spark keeps for the executor's files and deletes with it.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles


class SharedArrays:
    """Named arrays in one folder, given as a path or URI that every executor reaches."""

    def __init__(self, folder: str):
        self.folder = folder
        self._open: dict[str, np.ndarray] = {}

    def __reduce__(self):
        return SharedArrays, (self.folder,)

    def _store(self) -> tuple[fs.FileSystem, str]:
        if "://" not in self.folder:
            return fs.LocalFileSystem(), self.folder.removeprefix("file:")
        return fs.FileSystem.from_uri(self.folder)

    def save(self, name: str, values: np.ndarray) -> None:
        """Write an array whole or not at all, so that a repeated task does no harm."""
        store, folder = self._store()
        store.create_dir(folder, recursive=True)
        draft = f"{folder}/{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(values))
            out.write(np.ascontiguousarray(values))
        store.move(draft, f"{folder}/{name}.npy")

    def load(self, name: str) -> np.ndarray:
        """The array, mapped; from a store that has no local path, the executor's copy of it."""
        if name not in self._open:
            store, folder = self._store()
            path = f"{folder}/{name}.npy"
            if not isinstance(store, fs.LocalFileSystem):
                path = _executor_copy(store, path)
            self._open[name] = np.load(path, mmap_mode="r")
        return self._open[name]


def _executor_copy(store: fs.FileSystem, path: str) -> str:
    """The copy that this executor's tasks share; if several make it at once, the last one stays, and all are whole."""
    copy = os.path.join(SparkFiles.getRootDirectory(), *path.split("/")[-2:])
    if not os.path.exists(copy):
        os.makedirs(os.path.dirname(copy), exist_ok=True)
        draft = f"{copy}.{uuid.uuid4().hex}"
        fs.copy_files(path, draft, source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        os.replace(draft, copy)
    return copy


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in sorted keys, and whether it is there (if not, the place is any)."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def shard_bits(text_bytes: int, each: int = 1 << 25) -> int:
    """How many leading bits of a hash to shard by, so that a shard stands for about ``each`` bytes of text."""
    return max(4, (max(1, text_bytes) // each).bit_length())
