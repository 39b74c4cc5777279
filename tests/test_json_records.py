"""Test reading and writing published records. The malformed inputs are synthetic."""

import json
import random

import pytest

from assaygrid.catalog import Field
from assaygrid.plans.releases.records import export_records, import_records
from assaygrid.reporting import DataQualityError
from assaygrid.sources.json_records import parse_files, read_exports
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import create_local_df
from tests.support import (
    INF,
    NAN,
    make_table,
    read_published_records,
    read_published_lines,
    collect_sorted,
)

FIELDS = [
    Field("name", "Name", "string"),
    Field("count", "Count", "bigint"),
    Field("mix", "A/B"),
]
NULL_ROW = (None, None, None)

VALID_INPUTS = {
    '\n [ {"A\\/B": 1.5, "Name": " é\\u00e9", "Count": 2},\n {} ]\n': [
        (" éé", 2, 1.5),
        NULL_ROW,
    ],
    '{"Name": "a"}\r\n\r\n \n{"Name": "a\u2028b", "Other": [1]}': [
        ("a", None, None),
        ("a\u2028b", None, None),
    ],
    '{"A/B": 3}': [(None, None, 3.0)],
    '[{"Name": 1, "Count": "2", "A/B": "3"}, {"Count": 4}]': [
        NULL_ROW,
        (None, 4, None),
    ],
    '{"name": "a", "Count": 2.5, "A/B": true}\n{"A/B": "NaN"}': [NULL_ROW] * 2,
    '[{"Name": {"Name": "a"}, "A/B": [1], "Count": 7}]': [(None, 7, None)],
    '[{"Name": "a", "Name": "b", "A/B": 1e-320}]': [("b", None, 1e-320)],
    "[]": [],
}
MALFORMED_INPUTS = [
    None,
    "",
    " \n",
    "<html></html>",
    "null",
    "[1]",
    "[{}, null]",
    "[{}, 3]",
    '[{}, ""]',
    "[[{}]]",
    "[{}, []]",
    "[{},]",
    "[{}] x",
    "[{}]]",
    "[{}],[{}]",
    "[{}]\n[{}]",
    '[{"Name": "a"}, {"Name"',
    "[{'Name': 'a'}]",
    '[{"A/B": NaN}]',
    '[{"Name": [-"]}]',
    '{"A/B": "x\\x}',
    "{} {}",
    "{},{}",
    "{}\n[]",
    "{}\n3",
    "{}\nnull",
    '{\n"Name": "a"\n}',
    '{}\n{"Name":',
]


def test_parses_valid_files_and_rejects_malformed_files_entirely(spark):
    bodies = [*VALID_INPUTS, *MALFORMED_INPUTS]
    files_df = create_local_df(
        spark, list(enumerate(bodies)), "export_id bigint, body string"
    )
    parsed = parse_files(files_df, FIELDS)
    assert [
        bodies[export_id] for (export_id,) in collect_sorted(parsed.unreadable)
    ] == MALFORMED_INPUTS
    assert collect_sorted(parsed.readable) == list(
        enumerate(map(len, VALID_INPUTS.values()))
    )
    assert collect_sorted(parsed.records.drop("record_count")) == [
        (export_id, record_no, *record)
        for export_id, records in enumerate(VALID_INPUTS.values())
        for record_no, record in enumerate(records)
    ]


def test_parser_matches_stdlib_json_on_fuzzed_input(spark):
    rng = random.Random(3)
    first = '{"Name":"a\\"b","Count":12,"x":[{"y":-1.5e3}]}'
    second = '{"A/B":"\\n","Name":[null]}'

    def mutate(body):
        pos = rng.randrange(len(body))
        char = rng.choice(["", *'[]{}",:\\ x0-.\n\t'])
        return body[:pos] + char + body[pos + rng.randrange(3) :]

    def count_records(body):
        try:
            lines = map(json.loads, filter(str.strip, body.split("\n")))
            records = json.loads(body) if body.lstrip().startswith("[") else list(lines)
        except ValueError:
            return None
        return (
            len(records)
            if all(isinstance(record, dict) for record in records)
            else None
        )

    bodies = list(
        enumerate(map(mutate, [f"[{first},{second}]", f"{first}\n{second}"] * 2000))
    )
    parsed = parse_files(
        create_local_df(spark, bodies, "export_id bigint, body string"), FIELDS
    )
    counts = ((export_id, count_records(body)) for export_id, body in bodies)
    assert collect_sorted(parsed.readable) == [
        entry for entry in counts if entry[1] is not None
    ]


def test_imports_directory_and_rejects_unreadable_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for name, body in {
        "good": b'[{"Count": 1}]',
        "empty": b"",
        "latin": b'{"a": "\xe9"}',
    }.items():
        (input_dir / f"{name}.json").write_bytes(body)
    files_df = read_exports(spark, str(input_dir))
    assert collect_sorted(
        import_records(files_df, output_dir, FIELDS).rows, "count"
    ) == [(1,)]
    rejected = collect_sorted(
        VersionedOutput(spark, output_dir).read("quarantine"), "file_path"
    )
    assert rejected == [
        (f"file:{input_dir}/empty.json",),
        (f"file:{input_dir}/latin.json",),
    ]
    with pytest.raises(DataQualityError, match="(empty|latin).json"):
        import_records(files_df, output_dir, FIELDS, strict=True)


def test_export_preserves_text_and_order_and_overwrites_previous_output(
    spark, tmp_path, as_if_large
):
    names = [None, "", 'a "b" \\ \n\r\u2028', "Crème 𠮷", "UHT", "raw"]
    amounts = [1.005, -2.675, NAN, INF, None, 15.6]
    rows = [{"food": "x", "specification": n, "cml": a} for n, a in zip(names, amounts)]
    export_records(make_table(spark, "measurements", [{}] * 9), str(tmp_path))
    result = export_records(make_table(spark, "measurements", rows), str(tmp_path))
    expected = zip(range(1, 7), names, [1.01, -2.68, None, None, None, 15.6])
    assert collect_sorted(result.rows, "row_id", "food", "cml") == list(expected)
    assert result.report["written"] == {"records": 6}
    output = VersionedOutput(spark, tmp_path)
    assert [
        record["row_id"] for record in read_published_records(output, "records")
    ] == [2, 4, 5, 3, 6, 1]
    assert {len(record) for record in read_published_records(output, "records")} == {12}
    assert "Crème 𠮷" in read_published_lines(output, "records")[1]
