"""Tests for reading and writing CSV. All file contents, including malformed ones, are synthetic."""

import os
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from lanewise import plain_sql
from lanewise.errors import InputError
from lanewise.functions.cells import MISSING_TOKENS
from lanewise.jobs import exports, loading
from lanewise.jobs.queries import etl_csv_files
from lanewise.plans import queries, uploads
from lanewise.schema import FILE_POSITION, REQUIRED_COLUMNS
from lanewise.sources import csv_files
from lanewise.sources.csv_files import read_csv_cells
from lanewise.sources.inputs import read_event_log, read_facts
from lanewise.sources.outputs import write_csv
from lanewise.sources.tables import EVENTS, FACTS, UPLOADS
from tests import csv_rules
from tests.support import (
    assert_same_rows,
    make_fact,
    make_facts_df,
    run_sql,
    read_table_rows,
    to_tuples,
    write_table,
)

HEADER = ",".join(REQUIRED_COLUMNS)
COLUMN_NAMES = (*REQUIRED_COLUMNS, *uploads.EXTRA_COLUMNS)
CSV_FRAGMENTS = (
    "a",
    "é",
    " ",
    ",",
    ',"',
    '"',
    '""',
    "\n",
    '\n"',
    "\r\n",
    "\r",
    "NA",
    "\\",
)


def reference_accepted_records(data_dir):
    for file in read_table_rows(data_dir, UPLOADS):
        if csv_rules.verdict(file["content"])[0] == "ok":
            header, *records = csv_rules.parse(file["content"])
            for record_no, record in enumerate(records, start=1):
                cells = {
                    name: cell for name, cell in reversed(list(zip(header, record)))
                }
                values = (
                    None if cells.get(name) in MISSING_TOKENS else cells.get(name)
                    for name in COLUMN_NAMES
                )
                yield file["file_id"], record_no, *values


def parse_three_columns(text):
    return [
        tuple(cell or None for cell in [*record, "", ""][:3])
        for record in csv_rules.parse(text)[1:]
    ]


def assert_uploads_match_reference(spark, data_dir):
    files = read_table_rows(data_dir, UPLOADS)
    verdicts = [
        (file["file_id"], file["file_name"], *csv_rules.verdict(file["content"]))
        for file in files
    ]
    assert_same_rows(queries.validate_csv_files(spark, data_dir), verdicts)
    assert_same_rows(
        queries.read_csv_events(spark, data_dir), reference_accepted_records(data_dir)
    )
    return {verdict[2] for verdict in verdicts}


def test_upload_validation_and_parsing_match_reference(spark, data_dir):
    assert {"ok", "unparseable"} <= assert_uploads_match_reference(spark, data_dir)


def test_fuzzed_uploads_and_very_long_fields_match_reference(spark, tmp_path):
    rng = random.Random(3)
    prefixes = (
        "",
        "\ufeff",
        "\ufeff\n \n",
        f"{HEADER}\n",
        f'\ufeff"memo",{HEADER},memo\r\n',
    )
    contents = [
        rng.choice(prefixes) + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    contents += [
        None,
        f'{HEADER}\n"' + 'x""\n' * 50_000 + '"',
        f'{HEADER}\nT,"' + "x," * 50_000,
    ]
    files = [
        {"file_id": file_id, "file_name": "f", "content": text}
        for file_id, text in enumerate(contents)
    ]
    write_table(tmp_path, UPLOADS, files)
    assert len(assert_uploads_match_reference(spark, str(tmp_path))) == 6


def test_uploads_produce_same_facts_as_a_combined_event_log(spark, data_dir, tmp_path):
    records = sorted(
        reference_accepted_records(data_dir), key=lambda record: record[:2]
    )
    events = [
        dict(zip(COLUMN_NAMES, record[2:])) | {"event_seq": seq, "sender_id": None}
        for seq, record in enumerate(records)
    ]
    write_table(tmp_path, EVENTS, events)
    facts_df = etl_csv_files(spark, data_dir)

    expected = []
    for row in run_sql(
        tmp_path, plain_sql.load_statement("etl_fact_table")
    ).to_pylist():
        file_id, record_no, *_, sender_id, _ = records[row["event_seq"]]
        row.update(file_id=file_id, record_no=record_no, sender_id=sender_id)
        expected.append([row[name] for name in facts_df.columns])
    assert_same_rows(facts_df, expected)


def test_uploads_are_loaded_in_modification_time_order(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    files = {
        "z first.csv": f"{HEADER}\nT1,North\n".encode(),
        "a second.csv": f"{HEADER}\nT1,East\n".encode(),
        "empty 1+1.csv": b"",
        "binary.csv": b"\xff\xfe\x00",
        "short.csv": b"transaction_id\nT2\n",
    }
    for mtime, (name, content) in enumerate(files.items(), start=1):
        (input_dir / name).write_bytes(content)
        os.utime(input_dir / name, (mtime, mtime))

    result = loading.load_uploads(spark, str(input_dir), str(tmp_path / "out"))

    assert to_tuples(
        result.facts.select("transaction_id", "send_country", "file_id")
    ) == [("T1", "East", 2)]
    assert {
        row.file_id: (os.path.basename(row.file_name), row.verdict)
        for row in result.rejected.collect()
    } == {
        3: ("binary.csv", "unreadable"),
        4: ("short.csv", "missing_columns"),
        5: ("empty 1+1.csv", "empty"),
    }
    with pytest.raises(InputError, match="no row .* remains"):
        loading.load_uploads(spark, str(input_dir / "short.csv"), str(tmp_path / "out"))


@pytest.mark.parametrize("block_bytes", [61, 10**6])
def test_parsing_is_independent_of_input_split_size(
    spark, settings, tmp_path, block_bytes
):
    rng = random.Random(5)
    text = '\ufeff\r\n"a",b,c\r\n1,"' + "a line\n" * 40 + '",3\n'
    while len(text) < 2500:
        chunk = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(16))) + "\n"
        records = csv_rules.parse(chunk)
        text += (
            chunk
            if records is not None and all(len(record) <= 3 for record in records)
            else ""
        )
    (tmp_path / "log.csv").write_bytes(text.encode())
    settings("spark.sql.files.maxPartitionBytes", block_bytes)
    cells_df = read_csv_cells(spark, str(tmp_path / "log.csv"))
    settings("spark.sql.files.maxPartitionBytes", 10**6)

    assert to_tuples(
        cells_df.orderBy(FILE_POSITION).select("a", "b", "c")
    ) == parse_three_columns(text)


def test_single_line_records_use_built_in_reader_and_match_reference(
    spark, settings, tmp_path
):
    rng = random.Random(6)

    def make_field():
        text = "".join(
            rng.choices(
                ("a", "é", " ", "\t", ",", '"', '"', "\\", "#", "NA"),
                k=rng.randrange(5),
            )
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    expected = []
    for name, line_end in (("1.csv", "\n"), ("2.csv", "\r\n")):
        lines = [
            ",".join(make_field() for _ in range(rng.randrange(4))) for _ in range(4000)
        ]
        text = line_end.join(["\ufeff", 'a,"b",a', *lines])
        (tmp_path / name).write_bytes(text.encode())
        expected += parse_three_columns(text)
    settings("spark.sql.files.maxPartitionBytes", 5000)

    cells_df = read_csv_cells(spark, str(tmp_path))

    assert [file[-4:] for file in cells_df.inputFiles()] == [".csv", ".csv"]
    assert (
        to_tuples(cells_df.orderBy(FILE_POSITION).select("a", "b", "a_3")) == expected
    )


def test_preserves_order_across_single_line_and_multiline_files(spark, tmp_path):
    for name, text in (
        ("1.csv", "a,b\n1,x"),
        ("2 b.csv", 'a,b\n2,"y\nz"\n3'),
        ("3.csv", "a,b\n4,w"),
    ):
        (tmp_path / name).write_text(text)
    cells_df = (
        read_csv_cells(spark, str(tmp_path)).orderBy(FILE_POSITION).drop(FILE_POSITION)
    )
    assert to_tuples(cells_df) == [("1", "x"), ("2", "y\nz"), ("3", None), ("4", "w")]

    (tmp_path / "2 b.csv").write_text('a,c\n2,"y\nz"')
    with pytest.raises(InputError, match="different headers"):
        read_csv_cells(spark, str(tmp_path))


def test_rejects_oversized_quoted_record_before_merging_its_lines(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 500)
    settings("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "log.csv").write_text('a,b\n1,"x\n' + "2,y\n" * 400 + '3,z"\n')
    with pytest.raises(InputError, match="stays open"):
        read_csv_cells(spark, str(tmp_path))


def test_extra_columns_pass_through_regardless_of_name_or_content(spark, tmp_path):
    path = str(tmp_path / "log.csv")
    lines = [
        f"Status,event_seq,received_at,{HEADER}",
        "old,A-9,2026-03-01,T1",
        "VIP,A-17,03/01/2026 10:00,T1",
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))

    facts_df = loading.load_event_log(spark, path, str(tmp_path / "facts")).facts

    passthrough_df = facts_df.select("status", "Status_1", "event_seq", "received_at")
    assert to_tuples(passthrough_df) == [("unknown", "VIP", "A-17", "03/01/2026 10:00")]
    with pytest.raises(InputError, match="cells in received_at that cannot be read"):
        read_event_log(spark, path, also_required=["received_at"])


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    memos = [
        " outer ",
        "a,b",
        '"',
        'a "b" c',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "送金 ✓",
        "NA",
        "#1",
        None,
    ]
    memos += ["a\0b", "\0", "\ufeffa", "\t", "a\u2028b", 'x",\n' * 100_000]
    initiated_at = datetime(2026, 3, 8, 2, 30, 0, 123_456)
    facts_df = make_facts_df(
        spark,
        [
            make_fact(f"{n:03}", 0.1 * n, at=initiated_at, memo=memo)
            for n, memo in enumerate(memos)
        ],
    )
    facts_df = facts_df.withColumn(
        "sender_id", expr("bigint(nullif(transaction_id, '000'))")
    )
    assert set(to_tuples(write_csv(facts_df, str(tmp_path)))) == set(
        to_tuples(facts_df)
    )

    reloaded_df = read_facts(spark, str(tmp_path))
    assert set(to_tuples(reloaded_df.drop("memo"))) == set(
        to_tuples(facts_df.drop("memo"))
    )
    assert reloaded_df.dtypes == facts_df.dtypes


def test_export_overwrites_previous_output(spark, tmp_path):
    for num_rows in (3, 2):
        path = write_table(
            tmp_path / "in", FACTS, [make_fact(n, memo="é") for n in range(num_rows)]
        )
        totals = exports.export_facts_csv(spark, path, str(tmp_path / "new" / "folder"))
        assert to_tuples(totals) == [
            ("North -> South", num_rows, num_rows, 100.0 * num_rows, num_rows, None)
        ]
