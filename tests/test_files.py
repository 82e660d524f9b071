import bz2
import gzip
import io
import os
import zipfile
import zlib

import pytest
import zstandard

from landfall.sources.files import read_text_lines

# Made-up landed lines for the test.
LINES = ['{"name":"a"}', "", "  spaced  ", "tab\there", "naïve 東区", '{"name":"a"}', "ends with CR\r"]


def _payload():
    return "".join(v + "\n" for v in LINES).encode("utf-8")


CODECS = {
    "f.jsonl": lambda b: b,
    "f.jsonl.gz": gzip.compress,
    "f.jsonl.bz2": bz2.compress,
    "f.jsonl.deflate": zlib.compress,
    "f.jsonl.zst": lambda b: zstandard.ZstdCompressor().compress(b),
}


def _zip(b):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("inner.jsonl", b)
    return out.getvalue()


@pytest.mark.parametrize("name", list(CODECS) + ["f.jsonl.zip"])
def test_each_codec_by_extension(spark, scratch, name):
    folder = os.path.join(scratch, "landing", "dt=2024-01-09")
    os.makedirs(folder)
    enc = _zip if name.endswith(".zip") else CODECS[name]
    with open(os.path.join(folder, name), "wb") as f:
        f.write(enc(_payload()))
    rows = read_text_lines(spark, os.path.join(scratch, "landing")).collect()
    assert sorted(r.value for r in rows) == sorted(LINES)
    assert {r.source_file for r in rows} == {f"dt=2024-01-09/{name}"}


def test_glob_and_missing_path(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.jsonl"), "wb") as f:
        f.write(_payload())
    with open(os.path.join(folder, "b.jsonl.gz"), "wb") as f:
        f.write(gzip.compress(_payload()))
    rows = read_text_lines(spark, os.path.join(folder, "*.jsonl*")).collect()
    assert len(rows) == 2 * len(LINES)
    assert {r.source_file for r in rows} == {"a.jsonl", "b.jsonl.gz"}
    with pytest.raises(Exception):
        read_text_lines(spark, os.path.join(folder, "nothing-*.jsonl")).collect()
