"""Tests for ingesting zip archives, delimited text and CSV files from directories on disk."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from stratafit.plans.patients.files import (
    load_patient_files,
    parse_patients,
    patient_csv_column_types,
)
from stratafit.plans.ratings.archives import (
    ArchiveLoader,
    archive_audit,
    archive_catalogue_merge,
    load_archived_ratings,
)
from stratafit.plans.ratings.lines import load_rating_files
from stratafit.plans.ratings.lines_sql import RATING_LINES_INGEST, RATING_LINES_REJECTS
from stratafit.session import create_local_dataframe
from stratafit.sources.archives import explode_block_lines, select_member_lines, unpack
from stratafit.sources.csv_files import select_named_fields, split_into_record_blocks
from stratafit.sources.folders import read_archive_folder, read_csv_folder
from stratafit.sources.tables import SCHEMAS
from stratafit.storage.tables import OutputFolder
from tests import brute_force
from tests.support import (
    as_tuples,
    assert_same_rows,
    append_data_file,
    make_table_like,
    run_sql,
    setting,
    stop_at,
    write_files,
    written_plans,
    make_zip,
)

# Spark's binaryFile source fails on files larger than this setting, in bytes.
BINARY_FILE_MAX_LENGTH_SETTING = "spark.sql.sources.binaryFile.maxLength"


@pytest.fixture(scope="module")
def archives(odd_dir):
    return as_tuples(pq.read_table(odd_dir / "rating_archives.parquet"))


@pytest.fixture(scope="module")
def csv_files(odd_dir):
    return as_tuples(pq.read_table(odd_dir / "patient_files.parquet"))


def test_audit_detects_corrupt_archives_and_counts_lines(spark, odd_dir, archives):
    expected = []
    for archive_id, _, content in archives:
        members = brute_force.read_archive_members(content)
        ratings, movies = (
            (members or {}).get(f"export/{name}.dat") for name in ("ratings", "movies")
        )
        status_checks = {"damaged": members, "no_ratings": ratings, "no_movies": movies}
        status = next(
            (name for name, part in status_checks.items() if part is None), "complete"
        )
        n_valid = sum(map(bool, map(brute_force.rating_of, ratings or [])))
        expected.append(
            (archive_id, status, len(ratings or []), n_valid, len(movies or []))
        )
    assert_same_rows(archive_audit(spark, odd_dir), expected)
    assert (103, "damaged", 0, 0, 0) in expected


def test_archives_load_exactly_once_across_failures_reruns_and_redeliveries(
    spark, tmp_path, archives
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_files(
        input_dir,
        {
            f"export-{archive_id}.zip": content
            for archive_id, _, content in archives[:9]
        },
    )
    with stop_at("deliveries"):
        load_archived_ratings(spark, input_dir, output_dir)
    assert_same_rows(
        load_archived_ratings(spark, input_dir, output_dir),
        brute_force.parse_archived_ratings(archives[:9]),
    )

    write_files(
        input_dir,
        {f"again-{archive_id}.zip": content for archive_id, _, content in archives[8:]},
    )
    write_files(
        input_dir,
        {"copy-102.zip": archives[9][2], "aborted-102.zip": archives[9][2][:99]},
    )
    load_archived_ratings(spark, input_dir, output_dir)
    assert_same_rows(
        load_archived_ratings(spark, input_dir, output_dir),
        brute_force.parse_archived_ratings(archives),
    )

    output = OutputFolder(spark, output_dir)
    deliveries = {row.file_name: row for row in output.read("deliveries").collect()}
    assert (
        deliveries["again-101.zip"].status
        == deliveries["copy-102.zip"].status
        == "repeated"
    )
    assert deliveries["again-106.zip"].status == "damaged"
    assert "CRC" in deliveries["again-103.zip"].damage
    assert (
        output.read("rejected_rating_lines")
        .filter("archive_id = 101 AND reason = 'off_scale'")
        .count()
        == 3
    )


@pytest.mark.parametrize("table", ["ratings", "rejected_rating_lines"])
def test_each_line_is_loaded_or_rejected_after_failure_between_writes(
    spark, tmp_path, archives, table
):
    write_files(
        tmp_path / "inbox",
        {f"export-{archive_id}.zip": content for archive_id, _, content in archives},
    )
    with stop_at(table, after_writing=True):
        load_archived_ratings(spark, tmp_path / "inbox", tmp_path / "output")
    load_archived_ratings(spark, tmp_path / "inbox", tmp_path / "output")

    members_by_archive = {
        archive_id: brute_force.read_archive_members(content) or {}
        for archive_id, _, content in archives
    }
    lines = [
        (line_no, str(archive_id), line)
        for archive_id, members in members_by_archive.items()
        for line_no, line in enumerate(members.get("export/ratings.dat", []), 1)
    ]
    ratings, rejected = (
        pq.read_table(tmp_path / "output" / name)
        for name in ("ratings", "rejected_rating_lines")
    )
    assert_same_rows(
        ratings.select(range(6)), brute_force.parse_archived_ratings(archives)
    )
    assert len(ratings) + len(rejected) == len(lines)
    rejected_lines = make_table_like(
        "rating_lines", [(row[1], str(row[0]), row[2]) for row in as_tuples(rejected)]
    )
    expected = run_sql(RATING_LINES_REJECTS, rating_lines=rejected_lines).select(
        ["raw_line", "n_fields", "reason"]
    )
    assert_same_rows(rejected.select(expected.column_names), expected)


def test_each_file_is_loaded_or_logged_with_correct_status(spark, tmp_path):
    def make_export(user_id, padding=0):
        return make_zip(
            {
                "export/ratings.dat": f"{user_id}::2::3::4".encode(),
                "x" * (1 + padding): b"",
            }
        )

    input_dir = tmp_path / "inbox"
    loader = ArchiveLoader(OutputFolder(spark, tmp_path / "output"), movies_member=None)
    files = {
        "export-2.zip": (make_export(2)[:50], "damaged"),
        "export-2024-01.zip": (make_export(1), "loaded"),
        "export-2025-01.zip": (make_export(99), "conflicting"),
        "export-2026-01.zip": (make_export(1), "repeated"),
        "my export+ 9.zip": (make_export(9), "loaded"),
        "EXPORT-7.ZIP": (make_export(7), "loaded"),
        "50% of 3.zip": (None, "damaged"),
        "export-4.zip": (make_export(4, padding=900), "refused"),
        "export-7.tar": (b"other", "refused"),
    }
    write_files(input_dir, {name: content for name, (content, _) in files.items()})
    loader.load(read_archive_folder(spark, input_dir, largest_bytes=900))
    completed_files = {"export-2.zip": make_export(2), "50% of 3.zip": make_export(3)}
    write_files(input_dir, completed_files)
    loader.load(read_archive_folder(spark, input_dir, largest_bytes=900))

    expected_statuses = [
        *((name, status) for name, (_, status) in files.items()),
        *((name, "loaded") for name in completed_files),
    ]
    assert_same_rows(
        loader.output.read("deliveries").select("file_name", "status"),
        expected_statuses,
    )
    assert_same_rows(
        loader.ratings.read().select("archive_id", "user_id"),
        [(n, n) for n in (1, 2, 3, 7, 9)],
    )


def test_incremental_load_does_not_reread_processed_archives(spark, tmp_path):
    old_zip, new_zip = (
        make_zip({"export/ratings.dat": b"1::2::3::4", "notes" * length: b""})
        for length in (200, 1)
    )
    write_files(tmp_path / "inbox", {"export-1.zip": old_zip})
    load_archived_ratings(spark, tmp_path / "inbox", tmp_path / "output")
    write_files(tmp_path / "inbox", {"export-2.zip": new_zip})
    with setting(spark, BINARY_FILE_MAX_LENGTH_SETTING, len(new_zip)):
        assert (
            load_archived_ratings(
                spark, tmp_path / "inbox", tmp_path / "output"
            ).count()
            == 2
        )


def test_empty_directory_returns_empty_table(spark, tmp_path):
    assert load_archived_ratings(spark, tmp_path).count() == 0


def test_catalogue_merge_keeps_latest_records_regardless_of_delivery_order(
    spark, tmp_path, archives
):
    for batch in (archives[6:], archives[:10]):
        append_data_file(
            tmp_path, "rating_archives", make_table_like("rating_archives", batch)
        )
        catalogue_df = archive_catalogue_merge(spark, tmp_path, tmp_path / "output")
    assert_same_rows(catalogue_df, brute_force.parse_archived_catalogue(archives))
    assert (
        OutputFolder(spark, tmp_path / "output")
        .read("rejected_movie_lines")
        .filter("archive_id = 101")
        .count()
        == 3
    )


def test_line_numbers_are_preserved_across_blocks(spark):
    lines = ["", "", "é" * 40, *map(str, range(200)), ""]
    archive_rows = [
        (
            1,
            "a.zip",
            make_zip({"member": "".join(f"{line}\n" for line in lines).encode()}),
        )
    ]
    blocks_df = unpack(
        create_local_dataframe(spark, archive_rows, SCHEMAS["rating_archives"]),
        ["member"],
        block_bytes=7,
    )
    assert_same_rows(
        select_member_lines(explode_block_lines(blocks_df), "member"),
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
    )


def test_loads_rating_files_and_overwrites_table_on_rerun(spark, odd_dir, tmp_path):
    lines = [
        row
        for row in as_tuples(pq.read_table(odd_dir / "rating_lines.parquet"))
        if "\n" not in (row[2] or "")
    ]
    write_files(
        tmp_path / "in",
        {
            f"{i}.dat": "".join(f"{row[2] or ''}\n" for row in lines[i::2])
            for i in (0, 1)
        },
    )
    expected = run_sql(
        RATING_LINES_INGEST, rating_lines=make_table_like("rating_lines", lines)
    )
    for _ in range(2):
        load_rating_files(spark, tmp_path / "in", tmp_path / "output")
    output = OutputFolder(spark, tmp_path / "output")
    assert_same_rows(output.read("ratings"), expected)
    assert output.read("rejected_lines").count() == len(lines) - len(expected)


def test_rating_files_are_scanned_and_regex_matched_once(spark, tmp_path):
    write_files(
        tmp_path / "in",
        {"a.dat": "1::2::3.5::4\n1::2::9::4\n", "b.dat": "five\n5::6::1::7"},
    )
    with written_plans() as plans:
        ratings_df = load_rating_files(spark, tmp_path / "in", tmp_path / "output")
    assert [plan.count("RLIKE") for plan in plans if "FileScan text" in plan] == [1]
    assert ratings_df.columns == ["user_id", "movie_id", "rating", "rated_at"]
    assert_same_rows(ratings_df, [(1, 2, 3.5, 4), (5, 6, 1.0, 7)])
    rejected_df = OutputFolder(spark, tmp_path / "output").read("rejected_lines")
    assert_same_rows(
        rejected_df,
        [("a.dat", "1::2::9::4", 4, "off_scale"), ("b.dat", "five", 1, "field_count")],
    )


@pytest.mark.parametrize(
    ("text", "counts"), [("", [0, 0]), ("five\n", [0, 1]), ("5::6::1::7\n", [1, 0])]
)
def test_rerun_without_valid_or_invalid_lines_clears_corresponding_table(
    spark, tmp_path, text, counts
):
    for dir_name, content in (("first", "1::2::3::4\nsix\n" * 2), ("second", text)):
        write_files(tmp_path / dir_name, {"a.dat": content})
        load_rating_files(spark, tmp_path / dir_name, tmp_path / "output")
    output = OutputFolder(spark, tmp_path / "output")
    assert [
        output.read(name).count() for name in ("ratings", "rejected_lines")
    ] == counts


def test_patient_file_columns_are_resolved_by_name(spark, tmp_path, csv_files):
    write_files(
        tmp_path / "in",
        {f"spine-{file_id}.csv": text for file_id, _, text in csv_files},
    )
    patients_df = load_patient_files(spark, tmp_path / "in", tmp_path / "output")
    assert_same_rows(patients_df, brute_force.parse_patient_files(csv_files))
    malformed_df = (
        OutputFolder(spark, tmp_path / "output")
        .read("misshapen_records")
        .filter("file_id = 105")
    )
    assert_same_rows(
        malformed_df.select("record_no", "n_fields"), [(1, 1), (2, 1), (3, 2), (5, 8)]
    )


def test_column_types_are_inferred_from_all_values(spark, odd_dir, csv_files):
    expected = []
    for file_id, _, text in csv_files:
        header, records = brute_force.parse_csv_table(text)
        for i, name in enumerate(header):
            values = [
                value
                for _, record in records
                if (value := record[i].strip(" ")) not in ("", "NA")
            ]
            type_checks = {
                "empty": not values,
                "integer": all(re.fullmatch("[+-]?[0-9]+", value) for value in values),
                "double": all(map(brute_force.NUMBER_PATTERN.fullmatch, values)),
            }
            inferred_type = next(
                (type_name for type_name, matches in type_checks.items() if matches),
                "string",
            )
            expected.append(
                (
                    file_id,
                    i + 1,
                    name,
                    inferred_type,
                    len(records),
                    len(records) - len(values),
                )
            )
    assert_same_rows(patient_csv_column_types(spark, odd_dir), expected)


def test_record_numbers_are_preserved_across_blocks(spark):
    file_rows = [
        (n, "x\n" + "".join(f"{i}\n" for i in range(1, n + 1))) for n in range(9)
    ]
    files_df = create_local_dataframe(spark, file_rows, "file_id int, csv_text string")
    fields_df = select_named_fields(
        split_into_record_blocks(files_df, block_records=3), ["x"]
    )
    assert_same_rows(
        fields_df, [(n, i, str(i)) for n in range(9) for i in range(1, n + 1)]
    )


def test_reading_csv_in_multiple_splits_returns_same_records(
    spark, tmp_path, csv_files
):
    multiline_records = "".join(
        f'{i},"' + 'a,""\n\n' * (i % 7) + '"\r\n' + "\n" * (i % 2) for i in range(500)
    )
    files = [
        *csv_files,
        (200, "remarks.csv", "\n" * 900 + f"pelvic_tilt,class\n{multiline_records}"),
    ]
    write_files(tmp_path, {f"spine-{file_id}.csv": text for file_id, _, text in files})
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700), setting(
        spark, BINARY_FILE_MAX_LENGTH_SETTING, 20
    ):
        patients_df = parse_patients(read_csv_folder(spark, tmp_path, whole_bytes=20))
        assert_same_rows(patients_df, brute_force.parse_patient_files(files))


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    write_files(
        tmp_path, {"1.csv": 'class\n"open\n' + "x\n" * 500, "2.csv": "class\nNormal\n"}
    )
    for split_threshold_bytes in (0, 10_000):
        patients = parse_patients(
            read_csv_folder(spark, tmp_path, split_threshold_bytes)
        ).collect()
        assert [row.diagnosis for row in patients if row.file_id == 2] == ["Normal"]


def test_file_ids_are_derived_from_file_names(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "site3-0012.csv": "a",
            "spine--4.csv": "b",
            "spine.csv": b"\xff",
            "notes.txt": "c",
        },
    )
    write_files(tmp_path, {"MY SPINES 9.CSV": "d"})
    file_ids = {
        row.header[0]: row.file_id for row in read_csv_folder(spark, tmp_path).collect()
    }
    assert file_ids.pop("\N{REPLACEMENT CHARACTER}") < 0
    assert file_ids == {"a": 12, "b": -4, "d": 9}


def test_rejects_duplicate_csv_file_ids(spark, tmp_path):
    write_files(tmp_path, {"north-1.csv": "a", "south-01.csv": "b"})
    with pytest.raises(ValueError, match="number 1,"):
        read_csv_folder(spark, tmp_path)
