"""Arrays in a store without a local path are copied once for all tasks of an executor."""

from __future__ import annotations

import os

import numpy as np
from pyarrow import fs

from cardlake.llm.arrays import SharedArrays


class FarArrays(SharedArrays):
    """Stands in for arrays in an object store: the folder is reached through the store only."""

    def _store(self):
        root, folder = os.path.split(self.folder)
        return fs.SubTreeFileSystem(root, fs.LocalFileSystem()), folder

    def __reduce__(self):
        return FarArrays, (self.folder,)


def test_tasks_share_one_copy(spark, scratch):
    arrays = FarArrays(f"{scratch}/model-{os.path.basename(scratch)}")
    arrays.save("keys", np.arange(1000))
    arrays.save("none", np.zeros((0, 4), np.int64))
    assert arrays.load("keys").tolist() == list(range(1000)) and arrays.load("none").shape == (0, 4)
    os.rename(f"{arrays.folder}/keys.npy", f"{arrays.folder}/moved.npy")  # so a second copy could not be made
    again = FarArrays(arrays.folder).load("keys")
    assert isinstance(again, np.memmap) and again.sum() == 499500
