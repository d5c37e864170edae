"""Test that file operations behave the same on a mounted disk and through Hadoop."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from smeltery.filesystem import FileSystem

pytestmark = pytest.mark.usefixtures("file_access")


@pytest.fixture(params=["", "file:", "file://"])
def folder(request, tmp_path) -> str:
    return f"{request.param}{tmp_path}/a%20b #1"


def test_listings_are_sorted_and_exclude_hidden_files(spark, folder):
    fs = FileSystem(spark, folder)
    assert fs.names(folder) == []
    fs.make_folder(folder)
    assert fs.names(folder) == []
    for name in ("é, b", "a\nb", "%2F", "_own", ".draft"):
        fs.publish(f"{folder}/{name}", name.encode())
    assert fs.names(fs.qualified(folder)) == ["%2F", "a\nb", "é, b"]
    assert fs.names(folder, "_*") == ["_own"]
    assert (fs.read(f"{folder}/%2F"), fs.size(f"{folder}/%2F")) == (b"%2F", 3)


def test_move_creates_parent_folders_and_files_are_not_overwritten(spark, folder):
    fs = FileSystem(spark, folder)
    for name in "ab":
        fs.write(f"{folder}/{name}", name.encode())
    fs.move(f"{folder}/a", f"{folder}/deep/down/a")
    with pytest.raises(FileExistsError):
        fs.move(f"{folder}/b", f"{folder}/deep/down/a")
    with pytest.raises((FileExistsError, Py4JJavaError)):
        fs.write(f"{folder}/deep/down/a", b"other")
    assert (fs.names(folder), fs.read(f"{folder}/deep/down/a")) == (["b", "deep"], b"a")


def test_modification_times_can_be_set_and_listed(spark, folder):
    fs = FileSystem(spark, folder)
    for name in ("_claim", "other"):
        fs.make_folder(f"{folder}/{name}")
    fs.touch(f"{folder}/_claim", 1_000)
    assert fs.modified(folder, "_*") == {"_claim": 1_000}


def test_move_preserves_checksum_verification(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    spark.range(1, 2, 1, 1).write.csv(f"{tmp_path}/written")
    (name,) = fs.names(f"{tmp_path}/written")
    fs.move(f"{tmp_path}/written/{name}", f"{tmp_path}/moved")
    # Simulate file corruption.
    (tmp_path / "moved").write_text("2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.text(f"{tmp_path}/moved").collect()
