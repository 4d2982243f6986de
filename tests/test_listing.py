"""Tests for paginated listing of a fake object store, checksum files and directory totals."""

from bisect import bisect_right
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import md5

import pytest

from starsift.jobs.maintenance import measure_folders
from starsift.sources.listing import list_files, list_tree
from starsift.sources.object_pages import S3Pager, list_range
from tests.support import assert_same_rows, rows_of

NOON = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)
PAGE_SIZE = 20
NAME_SETS = {
    "digests": [md5(str(i).encode()).hexdigest() for i in range(5_000)],
    "numbered": [f"reviews-2025-{i}.json" for i in range(5_000)],
    "prefixes of each other": ["a" * length for length in range(1, 300)],
    "many scripts": [chr(code) + "/é" for code in range(0x21, 0xD000, 97)]
    + ["\U0001f600"],
}


@dataclass
class FakeS3Client:
    """Fake S3 client that returns at most ``PAGE_SIZE`` keys per request."""

    keys: list

    def __call__(self):
        return self

    def list_objects_v2(self, **request):
        start = bisect_right(
            self.keys, request.get("ContinuationToken") or request["StartAfter"]
        )
        keys = [
            key
            for key in self.keys[start : start + PAGE_SIZE]
            if key.startswith(request["Prefix"])
        ]
        page = {
            "IsTruncated": len(keys) == PAGE_SIZE,
            "NextContinuationToken": max(keys, default=None),
        }
        contents = [
            {"Key": key, "LastModified": NOON, "Size": fake_object_size(key)}
            for key in keys
        ]
        return {**page, "Contents": contents} if keys else page


def fake_object_size(key):
    return len(key.rpartition("/")[2])


def make_pager(names):
    keys = ["before", "store/", *(f"store/{name}" for name in names), "store2/other"]
    return S3Pager("bucket", "store/", FakeS3Client(sorted(keys)))


@pytest.mark.parametrize("kind", NAME_SETS)
def test_flat_directory_is_split_into_key_ranges_with_bounded_page_counts(kind):
    pager = make_pager(NAME_SETS[kind])
    ranges = [("", None)]
    listed = []
    n_passes = 0
    while ranges:
        tasks, ranges, n_passes = ranges, [], n_passes + 1
        for after, until in tasks:
            pages = [
                page.to_pylist()
                for page in list_range(pager, after, until, max_pages=2)
            ]
            objects = [
                [row for row in page if row["size_bytes"] is not None] for page in pages
            ]
            assert (
                max(map(len, objects), default=0) <= PAGE_SIZE
                and sum(map(bool, objects)) <= 2
            )
            listed += [row["object_name"] for page in objects for row in page]
            pending_ranges = [
                row for page in pages for row in page if row["size_bytes"] is None
            ]
            ranges += [(row["object_name"], row["until"]) for row in pending_ranges]
    assert sorted(listed) == sorted(NAME_SETS[kind])
    assert n_passes <= 8


def test_lists_object_store_on_executors(spark):
    names = [*NAME_SETS["digests"], ".a.crc", "_b", "sub/c"]
    tree = list_tree(spark, make_pager([*names, "empty/"])).drop("is_checksum")
    files = [(name, False, NOON, fake_object_size(name)) for name in names]
    assert_same_rows(tree, [*files, ("empty", True, NOON, None)])


def test_checksums_are_detected_by_content_and_directory_totals_roll_up(
    spark, tmp_path
):
    (tmp_path / "a" / "b" / "empty").mkdir(parents=True)
    files = {"a.json": b"{}", ".a.json.crc": b"{ }", "a/b/x": b"crc\0"}
    files["a/b/.x.crc"] = b"crc\0made up"
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    data_files = list_files(spark, str(tmp_path), skip_checksums=True).select(
        "object_name"
    )
    assert sorted(rows_of(data_files)) == [(".a.json.crc",), ("a.json",), ("a/b/x",)]
    assert_same_rows(
        measure_folders(spark, str(tmp_path)),
        [
            ("*", 0, 2, 5, 4, 20, 1),
            ("a", 1, 0, 0, 2, 15, 1),
            ("a/b", 2, 2, 15, 2, 15, 1),
            ("a/b/empty", 3, 0, 0, 0, 0, 0),
        ],
    )
