"""Tests for export file ingestion, using Python's CSV reader as the reference."""

import codecs
import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from renewcast.queries import files as queries
from renewcast.sources import export_files
from renewcast.sources.layouts import ACTIVITY, DEALS, LAYOUTS, MISSING_MARKERS
from renewcast.sources.storage import create_local_dataframe
from renewcast.sources.tables import table_path
from tests.awkward_tables import write_rows
from tests.support import assert_matches_sql, assert_same_rows, data_dir

# Synthetic field values that cover CSV parsing edge cases.
CELLS = [
    "a",
    " b ",
    "",
    "N/A",
    "n/A",
    '"',
    'x"y',
    "1,2",
    "up\ndown",
    "\r\n",
    "\n\n",
    "end\\",
    "é\x85",
]


def create_files_df(spark, layout, contents: dict[str, bytes]):
    rows = [
        (file_id, layout.kind, *file) for file_id, file in enumerate(contents.items())
    ]
    return create_local_dataframe(
        spark, rows, "file_id bigint, kind string, file_name string, content binary"
    )


def read_with_python(content: bytes, layout) -> list[dict]:
    """Parse one file with Python's CSV reader and return its valid records."""
    text = content.removeprefix(codecs.BOM_UTF8).decode(layout.encoding)
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    valid_records = (
        {
            heading: value
            for heading, value in zip(header, record)
            if value not in MISSING_MARKERS
        }
        for record in records
        if len(record) <= len(header)
    )
    return [
        {name: fields.get(h) for name, h in layout.headings.items()}
        for fields in valid_records
    ]


def read_delivered_files(folder: str, layout) -> dict[str, bytes]:
    return {
        file["file_name"]: file["content"]
        for file in pq.read_table(table_path(folder, "export_files")).to_pylist()
        if file["kind"] == layout.kind and file["file_name"].endswith(".csv")
    }


def read_records_with_file_names(contents: dict[str, bytes], layout) -> list[tuple]:
    return [
        (file_name, *record.values())
        for file_name, content in contents.items()
        for record in read_with_python(content, layout)
    ]


def generate_random_file(rng: random.Random, layout, n_records: int) -> bytes:
    header = rng.sample(
        [*layout.headings.values(), "Extra, one", "Extra\ntwo"], rng.randint(1, 9)
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows([[]] * rng.randint(0, 1) + [header])
    field_counts = [0, 1, len(header), len(header), len(header) + 1]
    writer.writerows(
        rng.choices(CELLS, k=rng.choice(field_counts)) for _ in range(n_records)
    )
    body = buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))
    return rng.choice([b"", codecs.BOM_UTF8]) + body.encode(layout.encoding)


def test_parses_million_character_multiline_field(spark):
    note = 'said "no",\n' * 100_000
    content = 'Deal Name\n"{}"\n'.format(note.replace('"', '""')).encode()
    records = export_files.read_records(
        create_files_df(spark, DEALS, {"a.csv": content}), DEALS
    )
    assert [row.deal_name for row in records.collect()] == [note]


def test_header_check_reports_schema_drift_and_duplicate_files(spark):
    first, second, *rest = ACTIVITY.headings.values()
    valid_header = ",".join([first, second, *rest]).encode()
    contents = {
        "exact.csv": codecs.BOM_UTF8 + b"\r\n" + valid_header + b"\r\n1,2",
        "swapped.csv": ",".join(
            [f'"{second}"', "z", first, "Z", "z", "", *rest[2:]]
        ).encode(),
        "repeated.csv": valid_header + b"," + first.encode(),
        "empty.csv": b"",
        "copy.csv": b"",
        "second copy.csv": b"",
        "ignored.tmp": b"",
    }
    all_headings = "|".join(sorted(ACTIVITY.headings.values()))
    report_df = export_files.check_headers(create_files_df(spark, ACTIVITY, contents))
    assert_same_rows(
        report_df.drop("kind", "file_name"),
        [
            (0, "", "", False, None),
            (1, "|".join(sorted(rest[:2])), "|Z|z", True, None),
            (2, "", "", False, None),
            (3, all_headings, "", False, None),
            (4, all_headings, "", False, 3),
            (5, all_headings, "", False, 3),
        ],
    )


def test_ingest_queries_match_python_csv_reader(spark):
    folder = data_dir("sf0.01")
    deals, opportunities, activity = (
        read_records_with_file_names(read_delivered_files(folder, layout), layout)
        for layout in LAYOUTS
    )
    assert_same_rows(
        queries.deal_files_ingest(spark, folder), [row for row in deals if row[3]]
    )
    assert_same_rows(queries.activity_files_union(spark, folder), activity)
    assert_same_rows(
        queries.opportunity_files_ingest(spark, folder).select(
            "file_name", "contact_id", "account_id"
        ),
        [row[:3] for row in opportunities if row[1] and any(row[2:])],
    )
    n_files = sum(len(read_delivered_files(folder, layout)) for layout in LAYOUTS)
    assert queries.export_header_check(spark, folder).count() == n_files


def test_features_from_files_match_features_from_parsed_records(spark, tmp_path):
    folder = data_dir("sf0.01")
    for layout in LAYOUTS:
        contents = read_delivered_files(folder, layout).values()
        records = [
            record
            for content in contents
            for record in read_with_python(content, layout)
        ]
        write_rows(tmp_path / f"{layout.kind}.parquet", layout.kind, records)
    features_df = queries.feature_table_from_files(spark, folder)
    assert_matches_sql(features_df, "feature_table", str(tmp_path))
