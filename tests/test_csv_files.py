import pandas as pd
import pytest

from tiercast.models.bundle import read_live_bundle
from tiercast.plans.ingestion import ingest_customer_files, ingest_lines
from tiercast.plans.scoring import score_customer_files, score_lines
from tiercast.schema import AOV, DATA_COLUMNS, INPUT_COLUMNS, MEMBERSHIP, TARGET
from tiercast.sources.csv_files import (
    extra_columns,
    parse_headers,
    parse_records,
    read_lines,
)
from tiercast.sources.reports import Reports

HEADER = ",".join(DATA_COLUMNS)

# Synthetic CSV lines, most of them deliberately malformed, mapped to their expected status.
LINE_CASES = {
    "1,2,3,4,0.5,Enrolled,100": "ok",
    '"1","2e1"," +3. ",NA,"null"," a ""b"", c ",.5': "ok",
    ",,,,,,": "ok",
    '1,2,3,4,0.5,"' + 'x""' * 20_000 + '",7': "ok",
    "1,2,3,4,0.5,Enrolled": "bad_row",
    "1,2,3,4,0.5,Enrolled,100,": "bad_row",
    '1,2,3,4,0.5,Enrolled,"100': "bad_row",
    '1,2,3,4,0.5,"Enrolled"x,100': "bad_row",
    "1d,2,3,4,0.5,Enrolled,100": "bad_row",
    "Infinity,2,3,4,0.5,Enrolled,100": "bad_row",
    '1,"2,5",3,4,0.5,Enrolled,100': "bad_row",
    "1, NA,3,4,0.5,Enrolled,100": "bad_row",
    " ": "bad_row",
}


def make_lines_df(spark, files: dict[str, list]):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]
    return spark.createDataFrame(
        rows, "file_name string, line_no int, line_text string"
    )


def test_validates_each_line_against_its_file_header(spark, tmp_path):
    files = {
        "plain": [HEADER, *LINE_CASES, ""],
        "reversed": [
            ",".join([*DATA_COLUMNS[::-1], TARGET]),
            "100,Enrolled,0.5,4,3,2,1,junk",
        ],
        "other_case": [
            HEADER.replace(AOV, AOV.title()).replace(f",{TARGET}", ""),
            "1,2,3,4,0.5,Enrolled",
        ],
        "headless": [None, "1,2,3,4,0.5,Enrolled,100"],
    }
    result_df = ingest_lines(
        make_lines_df(spark, files), Reports(spark, "ingest", str(tmp_path))
    )
    rows = {(row.file_name, row.line_no): row for row in result_df.collect()}
    assert [
        rows["plain", line_no].status for line_no in range(2, len(LINE_CASES) + 2)
    ] == list(LINE_CASES.values())
    assert len(rows) == len(LINE_CASES) + 3
    assert (
        rows["plain", 2][2:]
        == rows["reversed", 2][2:]
        == ("ok", None, 1, 2, 3, 4, 0.5, "Enrolled", 100)
    )
    assert rows["plain", 3][4:] == (1, 20, 3, None, None, ' a "b", c ', 0.5)
    assert rows["other_case", 2][2:4] == ("rejected_file", f"{AOV},{TARGET}")
    assert rows["headless", 2].missing_columns == ",".join(sorted(DATA_COLUMNS))
    assert all(set(row[4:]) == {None} for row in rows.values() if row.status != "ok")
    assert [
        len(pd.read_parquet(tmp_path / name))
        for name in ("customers", "bad_rows", "rejected_files")
    ] == [5, 9, 2]


def test_scoring_does_not_require_target_and_preserves_extra_columns(
    spark, data_dir, tmp_path
):
    header = ",".join(["remark", "shop", *DATA_COLUMNS, "shop", "Tier", "a.b"])
    lines_df = make_lines_df(
        spark,
        {
            "f": [
                header,
                '" say ""hi"", ",north,3,50,200,NA,0.2,Paused,junk,south,gold,c',
                "x,y,z",
            ]
        },
    )
    bundle = read_live_bundle(spark, data_dir)
    valid_row, bad_row = sorted(
        score_lines(lines_df, bundle, Reports(spark, "score", str(tmp_path))).collect()
    )
    typed_df = spark.createDataFrame(
        [(3.0, 50.0, 200.0, float("nan"), 0.2, "Paused")], INPUT_COLUMNS
    )
    assert valid_row[2:] == (
        "ok",
        None,
        ' say "hi", ',
        *bundle.score(typed_df).first()[-2:],
    )
    assert bad_row[2:] == ("bad_row", None, None, None, None)
    parts = map(pd.read_csv, (tmp_path / "scored_customers").glob("*.csv"))
    (written_record,) = (record for part in parts for record in part.to_dict("records"))
    assert (
        written_record["remark"] == valid_row.remark
        and written_record[MEMBERSHIP] == "Paused"
    )
    expected_extras = {
        "shop": "north",
        TARGET: "junk",
        "shop_": "south",
        "Tier_": "gold",
        "a.b": "c",
    }
    assert {name: written_record[name] for name in expected_extras} == expected_extras


def test_extra_columns_over_limit_are_serialized_as_json(spark):
    lines_df = make_lines_df(spark, {"one": ["n,x,y", "1,a,b"], "two": ["x,n", "c,2"]})
    headers = parse_headers(lines_df, ["n"])
    result_df = parse_records(lines_df, headers, ["n"]).withColumns(
        extra_columns(headers, ["n"], limit=1)
    )
    assert sorted(result_df.select("x", "other_fields").collect()) == [
        ("a", '[{"name":"y","text":"b"}]'),
        ("c", None),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"line {line_no}\r\n" for line_no in range(1, 2001))
    )
    (tmp_path / "short.csv").write_text("line 1\nline 2")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    lines = read_lines(session, str(tmp_path)).collect()
    assert len(lines) == 2002 and all(
        row.line_text == f"line {row.line_no}" for row in lines
    )


@pytest.mark.parametrize("job", [ingest_customer_files, score_customer_files])
def test_every_uploaded_line_gets_a_status(run, data_dir, job):
    lines_df = pd.read_parquet(f"{data_dir}/upload_lines.parquet").query(
        "line_no > 1 and line_text != ''"
    )
    result_df = run(job).by("file_name", "line_no")
    assert len(result_df) == len(lines_df) and set(result_df["status"]) == {
        "ok",
        "bad_row",
        "rejected_file",
    }
