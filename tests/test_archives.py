"""Tests for reading archived CSV files. Archives are synthetic; some are deliberately corrupt."""

from __future__ import annotations

import csv
import gzip
import io
import random
import tarfile
from collections import Counter

import pytest

from liftlab.plans import campaign, loads, quality
from liftlab.plans.sql import statement
from liftlab.schemas import ARCHIVES, COUPON_ASSIGNMENT
from liftlab.sources.archives import (
    UnpackedArchives,
    read_archive_rows,
    audit_archive_members,
)
from liftlab.sources.files import read_archives
from liftlab.sources.store import VersionedTable
from liftlab.sources.tar_csv import parse_csv_block, data_blocks, iter_csv_blocks
from tests.made_up import make_tar_gz
from tests.support import (
    read_archived_assignments,
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    make_df,
    iter_archive_members,
)


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_members_are_unioned_by_column_name(spark):
    content = make_tar_gz(
        {
            "a.csv": b'id,city\r\n1,"S\xe3o ""J"", Sul"\r\n\r\n2,\r\n3\r\n4,"two\nlines",surplus',
            "b.txt": b"\nextra,id\nx, 5 \n,2\n",
            "header.csv": b"id,never_used\n",
            "._a.csv": b"\x00\x05\x16\x07\xff",
        }
    )
    result_df = read_archive_rows(make_df(spark, [("lists.tar.gz", content)], ARCHIVES))
    assert_same_rows(
        result_df,
        make_df(
            spark,
            [
                ("1", 'São "J", Sul'),
                ("2",),
                ("3",),
                ("4", "two\nlines"),
                (" 5 ", None, "x"),
            ],
            "id string, city string, extra string",
        ),
    )


def test_any_corruption_rejects_entire_archive(spark):
    valid_archive = make_tar_gz({"a.csv": b"id\n1\n", "b.csv": b"id\n" + b"2\n" * 999})
    tar = gzip.decompress(valid_archive)
    corrupt_archives = {
        "empty": b"",
        "not gzip": tar,
        "not tar": gzip.compress(b"id\n1\n" * 200),
        "cut in the data": valid_archive[: len(valid_archive) // 2],
        "cut in the checksum": valid_archive[:-3],
        "wrong checksum": valid_archive[:-8] + bytes(4) + valid_archive[-4:],
        "member cut off": gzip.compress(tar[:2000]),
        "header cut off": gzip.compress(tar[:1100]),
        "header garbled": gzip.compress(tar[:1024] + b"?" * 512 + tar[1536:]),
    }
    archives_df = make_df(spark, list(corrupt_archives.items()), ARCHIVES)
    unpacked = UnpackedArchives.of(archives_df)
    assert unpacked.rows(["id"]).count() == 0
    assert {name for name, reason in unpacked.damaged.collect() if reason} == set(
        corrupt_archives
    )
    expected = [(name, 0, None, None, None, "unreadable") for name in corrupt_archives]
    assert_same_rows(audit_archive_members(archives_df), expected)


def test_symlinks_are_not_followed(spark):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        link = tarfile.TarInfo("link.csv")
        link.type, link.linkname = tarfile.SYMTYPE, "../outside.csv"
        archive.addfile(link)
    audit_df = audit_archive_members(
        make_df(spark, [("x", buffer.getvalue())], ARCHIVES)
    )
    assert_same_rows(audit_df, [("x", 1, "link.csv", 0, 0, "not_a_file")])


def test_large_member_and_long_field_are_not_truncated(spark):
    lines = ["id", *map(str, range(400_000)), "x" * 200_000]
    archives_df = make_df(
        spark, [("big", make_tar_gz({"a": "\n".join(lines).encode()}))], ARCHIVES
    )
    stats = (
        read_archive_rows(archives_df, ["id"])
        .selectExpr("count(*)", "max(length(id))")
        .first()
    )
    assert tuple(stats) == (400_001, 200_000)


def test_csv_blocks_split_on_record_boundaries():
    def parse_records(text):
        return list(filter(None, csv.reader(io.StringIO(text, newline=""))))

    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices(["a", ",", '"', '""', "\n", "\r\n"], k=30))
        blocks = list(iter_csv_blocks(io.StringIO(text, newline=""), rng.randint(1, 9)))
        assert "".join(blocks) == text
        assert [
            record for block in blocks for record in parse_records(block)
        ] == parse_records(text)


def test_parse_csv_block_matches_csv_module():
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(
            rng.choices(["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n"], k=20)
        )
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected = Counter(
            tuple(f or None for f in [*record, ""][:2]) for record in records
        )
        table = parse_csv_block(["x", "y"], text, ["x", "y"])
        assert Counter(zip(*table.to_pydict().values())) == expected, text


def test_archive_is_read_in_single_pass_without_seeking():
    class NonSeekableStream(io.BytesIO):
        def seek(self, *_):
            raise AssertionError("rewound")

    stream = NonSeekableStream(make_tar_gz({"a": b"id\n1\n", "b": b"id\n2\n"}))
    assert [block for _, block, _ in data_blocks(stream, "latin-1")] == ["1\n", "2\n"]


def test_archives_exceeding_binary_file_max_length_are_streamed(
    spark, settings, tmp_path
):
    (tmp_path / "100% sure #1.tar.gz").write_bytes(make_tar_gz({"a": b"id\n1\n"}))
    assert_same_rows(
        read_archive_rows(read_archives(spark, str(tmp_path), by_path=False)), [("1",)]
    )
    settings({"spark.sql.sources.binaryFile.maxLength": "10"})
    assert_same_rows(read_archive_rows(read_archives(spark, str(tmp_path))), [("1",)])


def test_ingest_stores_rows_and_quarantines_corrupt_archives(spark, tables, tmp_path):
    result_df = loads.assignment_archive_ingest(spark, tables, str(tmp_path))
    assert_same_rows(result_df, read_archived_assignments(tables))
    quarantined_df = (
        VersionedTable(spark, f"{tmp_path}/unreadable_archives")
        .read()
        .select("file_name")
    )
    corrupt_files = [
        (name,) for name, members in iter_archive_members(tables) if members is None
    ]
    assert_same_rows(quarantined_df, corrupt_files)


def test_audit_reports_every_member(spark, tables):
    expected = []
    for name, members in iter_archive_members(tables):
        if members is None:
            expected.append((name, 0, None, None, None, "unreadable"))
        for member_no, (member, records) in enumerate(members or (), start=1):
            status = "loaded" if records else "no_rows" if member.size else "empty"
            status = status if member.isreg() else "not_a_file"
            expected.append(
                (name, member_no, member.name, member.size, len(records), status)
            )
    assert_same_rows(quality.archive_member_audit(spark, tables), expected)


def test_coupon_value_comparison_matches_reference_sql(spark, tables):
    connection = connect_duckdb(tables)
    connection.register(
        "archived",
        make_arrow_table(read_archived_assignments(tables), COUPON_ASSIGNMENT),
    )
    expected = connection.sql(statement("archived_coupon_tests")).to_arrow_table()
    assert_same_rows(campaign.coupon_value_comparison(spark, tables), expected)
