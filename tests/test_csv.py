"""Tests for CSV ingestion. All lines are synthetic, and many are intentionally malformed."""

from pathlib import Path

from compare import assert_same_rows
from tripflow.plans.csv_loads import ingest_landing_folder, load_csv_folder
from tripflow.sources.csv_files import HEADER, escape_file_name

START = "2024-01-07T10:00:00Z"
END = "2024-01-07 10:10:00"
VALID_LINE = f"{START},{END},00907,41234.0,2.5,12"

EXPECTED_ROWS_BY_LINE = {
    VALID_LINE: (START, END, "00907", "41234.0", 2.5, 12.0),
    f'"{START}",{END}, 907 ,"pier 9, north","0.5",-3.': (
        START,
        END,
        " 907 ",
        "pier 9, north",
        0.5,
        -3.0,
    ),
    'junk,"say ""hi""",back\\slash,null,.5,+1': (
        "junk",
        'say "hi"',
        "back\\slash",
        "null",
        0.5,
        1.0,
    ),
    '"",,,,,': (None,) * 6,
}
MALFORMED_LINES = [
    " ",
    "END OF BATCH",
    f"{START},{END},00907,41234",
    f"{VALID_LINE},cash,1",
    f"{VALID_LINE},",
    f"{START},{END},00907,41234,2.5,$12.50",
    f"{START},{END},00907,41234,NaN,12",
    f"{START},{END},00907,41234,2.5.1,12",
    f'"{VALID_LINE}',
    "retry " * 5000,
]


def write_csv(
    folder: Path, name: str, lines: list[str], line_terminator: str = "\n"
) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(
        (line_terminator.join([HEADER, *lines]) + line_terminator).encode()
    )


def test_lines_are_loaded_quarantined_or_skipped(store, tmp_path):
    special_char_name = "fleet 3+ü%20.csv"
    write_csv(
        tmp_path / "landing",
        special_char_name,
        [*MALFORMED_LINES, "", HEADER, *EXPECTED_ROWS_BY_LINE, VALID_LINE],
        "\r\n",
    )
    trips, malformed = load_csv_folder(str(tmp_path / "landing"), store)
    assert_same_rows(
        trips.read(),
        [
            (special_char_name, *row)
            for row in (
                *EXPECTED_ROWS_BY_LINE.values(),
                EXPECTED_ROWS_BY_LINE[VALID_LINE],
            )
        ],
    )
    assert_same_rows(
        malformed.read(), [(special_char_name, line) for line in MALFORMED_LINES]
    )


def test_escaped_hidden_files_are_loaded_and_audited(store, tmp_path):
    names = ["_late.csv", ".hidden.csv", "half._COPYING_", "~_late.csv~", "~plain.csv"]
    for name in names:
        write_csv(tmp_path / "landing", escape_file_name(name), [VALID_LINE, "junk"])
    trips, _ = load_csv_folder(str(tmp_path / "landing"), store)
    assert_same_rows(trips.read().select("file_name"), [(name,) for name in names])
    audit_df = (
        ingest_landing_folder(str(tmp_path / "landing"), store)
        .audit.read()
        .drop("batch")
    )
    assert_same_rows(audit_df, [(name, 1, 1, 1) for name in names])


def test_ingests_files_with_glob_characters_once_and_skips_non_partition_subfolders(
    store, tmp_path
):
    names = ["plain.csv", "resent[1].csv", "{late}*.csv"]
    for name in names:
        write_csv(tmp_path / "landing", name, [VALID_LINE, VALID_LINE, "junk"])
    write_csv(tmp_path / "landing" / "incoming", "half.csv", [VALID_LINE])
    audit_df = (
        ingest_landing_folder(str(tmp_path / "landing"), store)
        .audit.read()
        .drop("batch")
    )
    assert_same_rows(audit_df, [(name, 1, 2, 2) for name in names])


def test_ingests_each_file_exactly_once_across_restarts(store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert ingest_landing_folder(str(landing_dir), store).audit.read().isEmpty()

    write_csv(landing_dir, "a.csv", [*EXPECTED_ROWS_BY_LINE, *MALFORMED_LINES])
    write_csv(landing_dir, "only_header.csv", [""])
    tables = ingest_landing_folder(str(landing_dir), store)
    for commit_file in ("0", ".0.crc"):
        (Path(tables.bronze.progress) / "commits" / commit_file).unlink()

    write_csv(landing_dir, "b.csv", [VALID_LINE, VALID_LINE])
    write_csv(landing_dir, "c.csv", MALFORMED_LINES[:1])
    ingest_landing_folder(str(landing_dir), store, files_per_batch=1)
    expected_audit = [
        ("a.csv", len(MALFORMED_LINES), len(EXPECTED_ROWS_BY_LINE), 1),
        ("b.csv", 0, 2, 2),
        ("c.csv", 1, 0, 0),
    ]
    assert_same_rows(tables.audit.read().drop("batch"), expected_audit)
    counts = [
        table.read().count()
        for table in (tables.bronze, tables.silver, tables.malformed)
    ]
    assert counts == [len(EXPECTED_ROWS_BY_LINE) + 2, 3, len(MALFORMED_LINES) + 1]
