"""Export files to fixed folder paths for external tools that cannot read a manifest."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from cdcmart.folder import Folder


def export_folder(folder: Folder, name: str) -> Folder:
    return Folder(folder.spark, folder.url(f"exports/{name}"))


@contextmanager
def replace_export(folder: Folder, name: str) -> Iterator[str]:
    """Yield the URL of an empty staging folder and rename it to `exports/<name>` on success.

    The previous export is archived under `data/exports`.
    """
    staging_dir = f"data/exports/{uuid4().hex}"
    target_dir = f"exports/{name}"
    yield folder.ensure_child(staging_dir)
    folder.ensure_child("exports")
    if folder.exists(target_dir):
        folder.rename(target_dir, f"data/exports/{uuid4().hex}")
    folder.rename(staging_dir, target_dir)
