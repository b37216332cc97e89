"""Reading members out of zip archives inside Python workers.

Imports nothing from the package, so it can be shipped to workers by value.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd


def csv_members(batches, suffix: str = ".csv"):
    """For each archive row (file_id, file_name, content), yield one row per
    member whose name ends in ``suffix`` (case-insensitive) with the member's
    UTF-8 text.  Every matching member is read, not only the first."""
    for pdf in batches:
        ids, names, members, texts = [], [], [], []
        for file_id, file_name, content in zip(pdf["file_id"], pdf["file_name"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir() or not info.filename.lower().endswith(suffix):
                        continue
                    ids.append(file_id)
                    names.append(file_name)
                    members.append(info.filename)
                    texts.append(archive.read(info).decode("utf-8"))
        yield pd.DataFrame({"file_id": pd.array(ids, dtype="Int64"), "file_name": names,
                            "member_name": members, "text": texts})
