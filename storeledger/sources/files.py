"""Report files: one text file per report, written by the task that holds the report row, plus the manifest
and the list of files still to deliver.

Files go to ``<root>/<tenant>/<year>/<file name>``: report names carry no year, so the year folder keeps a
name from repeating.  Rewriting a file gives the same bytes, so a retried task is harmless; each file is
written to a hidden part file and renamed into place, so a reader never sees half a report.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def mounted(folder: str) -> str:
    """The path of ``folder``, which must be mounted under the same name on every machine, as tasks open files in it themselves."""
    scheme, colon, path = folder.partition(":")
    if not colon or "/" in scheme:
        return folder
    if scheme != "file":
        raise ValueError(f"{folder} is not a mounted folder; files with names of their own cannot be written there")
    return "/" + path.lstrip("/")


MANIFEST = StructType([
    StructField("tenant_id", StringType()), StructField("terminal_id", StringType()),
    StructField("business_date", StringType()), StructField("file_name", StringType()),
    StructField("path", StringType()), StructField("bytes", LongType()),
])


def write_report_files(files: DataFrame, root: str) -> DataFrame:
    """Write every (tenant_id, terminal_id, business_date, file_name, content) row as a file; returns the
    manifest of written files."""
    root = mounted(root)

    def write(batches):
        for pdf in batches:
            out = []
            for tenant, terminal, day, name, content in pdf[
                    ["tenant_id", "terminal_id", "business_date", "file_name", "content"]].itertuples(
                    index=False, name=None):
                folder = os.path.join(root, str(tenant).strip(), str(day)[:4])
                os.makedirs(folder, exist_ok=True)
                path = os.path.join(folder, name)
                data = content.encode("utf-8")
                part = os.path.join(folder, f".{name}.{uuid.uuid4().hex}.part")
                with open(part, "xb") as fh:
                    fh.write(data)
                os.replace(part, path)
                out.append((tenant, terminal, str(day), name, path, len(data)))
            yield pd.DataFrame(out, columns=MANIFEST.names)

    rows = files.select("tenant_id", "terminal_id", F.col("business_date").cast("string"), "file_name", "content")
    return rows.mapInPandas(write, MANIFEST)


def pending_deliveries(manifest: DataFrame, receipts: DataFrame) -> DataFrame:
    """Written files with no successful receipt (``receipts``: path, status), to be delivered again."""
    done = receipts.filter(F.col("status") == "success").select("path").distinct()
    return manifest.join(done, "path", "left_anti")
