"""Writing per-row blobs (such as DICOM instance files) to ``<study>/<series>/<instance>.<ext>``.

Spark has no writer that puts one file per row under a path built from the
row, so a small ``mapInArrow`` step writes each blob through ``pyarrow.fs``
(local, HDFS, S3 or GCS URIs alike) and returns the manifest. Writes
replace the file, so a retried task writes the same bytes again.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A DICOM UID: digit groups separated by dots, at most 64 characters, no
# empty group and no leading zero unless the group is '0'.
_UID = re.compile(r"(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*))*")

MANIFEST_SCHEMA = "study_instance_uid string, series_instance_uid string, sop_instance_uid string, path string, bytes long, error string"

_MANIFEST_ARROW = pa.schema(
    [
        ("study_instance_uid", pa.string()),
        ("series_instance_uid", pa.string()),
        ("sop_instance_uid", pa.string()),
        ("path", pa.string()),
        ("bytes", pa.int64()),
        ("error", pa.string()),
    ]
)


def _valid(uid) -> bool:
    return isinstance(uid, str) and len(uid) <= 64 and _UID.fullmatch(uid) is not None


def _writer(root: str, ext: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            cols = batch.to_pydict()
            out = []
            for study, series, inst, blob in zip(
                cols["study_instance_uid"], cols["series_instance_uid"], cols["sop_instance_uid"], cols["blob"]
            ):
                if not (_valid(study) and _valid(series) and _valid(inst)):
                    out.append((study, series, inst, None, None, "invalid identifier"))
                    continue
                if blob is None:
                    out.append((study, series, inst, None, None, "fetch failed"))
                    continue
                folder = f"{base}/{study}/{series}"
                try:
                    filesystem.create_dir(folder, recursive=True)
                    with filesystem.open_output_stream(f"{folder}/{inst}.{ext}") as f:
                        f.write(blob)
                    out.append((study, series, inst, f"{root.rstrip('/')}/{study}/{series}/{inst}.{ext}", len(blob), None))
                except OSError as exc:
                    out.append((study, series, inst, None, None, f"write failed: {exc}"))
            if out:
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, _MANIFEST_ARROW)], schema=_MANIFEST_ARROW
                )

    return write


def write_attachments(instances: DataFrame, root: str, ext: str = "dcm") -> DataFrame:
    """Write each row's ``blob`` to ``root/<study>/<series>/<instance>.<ext>`` and return the manifest.

    A bad identifier or a missing blob (failed fetch) gives a null path and
    the reason in ``error``. A ``root`` without scheme lies in the cluster's default
    file system. The returned DataFrame is computed once per
    action; persist it if it is read more than once.
    """
    path = instances.sparkSession._jvm.org.apache.hadoop.fs.Path(root)
    qualified = path.getFileSystem(instances.sparkSession._jsc.hadoopConfiguration()).makeQualified(path).toString()
    root = re.sub(r"^file:/+", "file:///", qualified)
    cols = instances.select("study_instance_uid", "series_instance_uid", "sop_instance_uid", "blob")
    return cols.mapInArrow(_writer(root, ext), MANIFEST_SCHEMA)
