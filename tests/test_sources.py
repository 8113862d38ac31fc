"""File sources on small made-up files."""

from __future__ import annotations

import hashlib
import os
import tempfile

from voxframe.sources.files import read_contacts, read_documents


def test_read_contacts_numbers_lines_per_file(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    # Made-up contacts: a quoted field with a newline, a short line and a long line.
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write(' Phone_Number ,First Name\n+15550001,"Ann\nMarie"\n+15550002\n+15550003,Bo,extra\n')
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write("phone_number\n+4470000\n")
    rows = sorted((os.path.basename(r.file_key), r.line_no, list(r.cells)) for r in read_contacts(spark, d).collect())
    assert rows == [
        ("a.csv", 1, [" Phone_Number ", "First Name"]),
        ("a.csv", 2, ["+15550001", "Ann\nMarie"]),
        ("a.csv", 3, ["+15550002", ""]),
        ("a.csv", 4, ["+15550003", "Bo"]),
        ("b.csv", 1, ["phone_number"]),
        ("b.csv", 2, ["+4470000"]),
    ]


def test_read_documents_hash_mime_and_size(spark):
    d = tempfile.mkdtemp(prefix="docs-")
    small, big = b"hello", b"x" * 64
    open(os.path.join(d, "Note.MD"), "wb").write(small)
    open(os.path.join(d, "blob.bin"), "wb").write(big)
    got = {r.filename: (r.file_hash, r.mime_type, r.processing_status) for r in read_documents(spark, d, max_bytes=10).collect()}
    assert got == {
        "Note.MD": (hashlib.sha256(small).hexdigest(), "text/markdown", "pending"),
        "blob.bin": (hashlib.sha256(big).hexdigest(), "application/octet-stream", "failed"),
    }
