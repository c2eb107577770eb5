"""Test the text, CSV and JSON Lines readers. All records, valid or malformed, are synthetic."""

import gzip
from dataclasses import replace

import pytest

from tabmill.sources.delimited import (
    CsvLayout,
    Field,
    audit_headers,
    parse_csv,
    read_csv,
)
from tabmill.sources.json_lines import parse_json_lines
from tabmill.sources.lines import read_lines
from tabmill.sources.validated import parse_valid_records, get_rejected_lines
from tests.support import LINE_SCHEMA, assert_rows, build_line_rows, collect_tuples

CSV_LAYOUT = CsvLayout(
    [
        Field("id", "bigint"),
        Field("name"),
        Field("top_speed", "double", header="TOP-SPEED"),
    ],
    null_token="?",
)


class TestLines:
    def test_line_numbers_are_independent_of_file_splits(
        self, spark, settings, tmp_path
    ):
        files = [
            [f"{name} {n}" * (n % 7) for n in range(900)]
            for name in ("first", "second")
        ]
        for name, lines in zip("ab", files):
            (tmp_path / name).write_text("\n".join(lines))
        unsplit_rows = sorted(collect_tuples(read_lines(spark, str(tmp_path))))
        assert [row[1:4] for row in unsplit_rows] == [
            row[1:] for row in build_line_rows(*files)
        ]
        assert len({row[0] for row in unsplit_rows}) == len(unsplit_rows)

        settings("spark.sql.files.maxPartitionBytes", "3000")
        assert sorted(collect_tuples(read_lines(spark, str(tmp_path)))) == unsplit_rows

    def test_handles_bom_crlf_and_gzip(self, spark, tmp_path):
        (tmp_path / "a.csv").write_bytes("\ufeffid,name\r\n1,é\r\n".encode())
        (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"top_speed,id\n9,2"))
        (tmp_path / "c.csv").write_bytes(b"")
        parsed_df = read_csv(spark, str(tmp_path), CSV_LAYOUT).select(
            "line_no", *CSV_LAYOUT.names
        )
        assert_rows(parsed_df, [(2, 1, "é", None), (2, 2, None, 9)])

    def test_empty_file_returns_no_rows(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("")
        assert read_csv(spark, str(tmp_path), CSV_LAYOUT).isEmpty()


class TestLenientCsv:
    FILES = (
        ["ID,Name,Top-Speed", "1,a,10"],
        ['"top-speed",colour,id,ID', "20,red,2,99"],
        ['id,"name', "3,lost"],
        ["", "4,unnamed"],
    )

    def test_maps_columns_by_header_per_file(self, table, join_strategy):
        parsed_df = parse_csv(
            table(LINE_SCHEMA, build_line_rows(*self.FILES)), CSV_LAYOUT
        )
        assert_rows(
            parsed_df.select(*CSV_LAYOUT.names),
            [(1, "a", 10), (2, None, 20), (None,) * 3],
        )

    def test_positional_mapping_keeps_all_files(self, table, join_strategy):
        lines_df = table(
            LINE_SCHEMA, [*build_line_rows(*self.FILES), (999, 9, 2, "5,headless")]
        )
        parsed_df = parse_csv(lines_df, replace(CSV_LAYOUT, by_position=True))
        header_mismatch_rows = [
            (20, "red"),
            (3, "lost"),
            (4, "unnamed"),
            (5, "headless"),
        ]
        expected = [(1, "a", True), *((*row, False) for row in header_mismatch_rows)]
        assert_rows(parsed_df.select("id", "name", "header_matches"), expected)

    def test_header_audit(self, table):
        expected = [
            (0, 1, True, [], []),
            (1, 1, True, ["name"], ["colour"]),
            (2, 1, False, None, None),
            (3, 1, True, ["id", "name", "top-speed"], [""]),
        ]
        assert_rows(
            audit_headers(table(LINE_SCHEMA, build_line_rows(*self.FILES)), CSV_LAYOUT),
            expected,
        )

    def test_deduplicates_header_ingested_twice(self, table):
        rows = [(1, 0, 1, "id"), (2, 0, 1, "id"), (3, 0, 2, "7")]
        assert_rows(
            parse_csv(table(LINE_SCHEMA, rows), CSV_LAYOUT).select("line_id", "id"),
            [(3, 7)],
        )

    def test_keeps_rows_with_invalid_cells_and_drops_malformed_lines(self, table):
        lines = [
            '1," a,""b"" ", 2 ',
            "?,?,?",
            "1.5,,fast,x",
            "8",
            "8",
            "  ",
            '9,"open',
            '9,"a"b',
        ]
        parsed_df = parse_csv(
            table(LINE_SCHEMA, build_line_rows(lines)),
            replace(CSV_LAYOUT, has_header=False),
        )
        assert parsed_df.columns == [
            "line_id",
            *CSV_LAYOUT.names,
            "n_fields",
            "bad_cells",
        ]
        expected = [
            (1, 1, ' a,"b" ', 2, 3, 0),
            (2, None, None, None, 3, 0),
            (3, None, None, None, 4, 2),
            (4, 8, None, None, 1, 0),
            (5, 8, None, None, 1, 0),
        ]
        assert_rows(parsed_df, expected)


class TestStrictCsv:
    GOOD = {
        "1,a,2.5": (1, "a", 2.5),
        '" 2 ","b,c", +1e1 ': (2, "b,c", 10),
        ',"",': (None, None, None),
    }
    BAD = {
        "  ": ("blank", None),
        'id,"a,1': ("quoting", None),
        '"Id",name': ("header", None),
        "1,a": ("field_count", None),
        "1,a,2,": ("field_count", None),
        "1.5,a,?": ("bad_number", "id"),
        f"{2**63},a,1": ("bad_number", "id"),
        "1,a,NaN": ("bad_number", "top_speed"),
        "1,a, ": ("bad_number", "top_speed"),
    }

    @pytest.fixture
    def lines(self, table):
        return table(LINE_SCHEMA, build_line_rows([*self.GOOD, *self.BAD]))

    def test_parses_valid_records(self, lines):
        assert_rows(
            parse_valid_records(lines, CSV_LAYOUT).drop("line_id"), self.GOOD.values()
        )

    def test_rejected_lines_report_first_failure_reason(self, lines):
        rejected_df = get_rejected_lines(lines, CSV_LAYOUT).select(
            "raw_line", "reason", "bad_column"
        )
        assert_rows(rejected_df, [(line, *error) for line, error in self.BAD.items()])

    def test_column_pruning_does_not_affect_validation(self, lines):
        valid_df = parse_valid_records(lines, CSV_LAYOUT)
        assert (
            valid_df.count() == len(valid_df.select("name").collect()) == len(self.GOOD)
        )


class TestJsonLines:
    FIELDS = (Field("name"), Field("age", "bigint"), Field("pay", "double"))

    def parse(self, table, lines):
        return parse_json_lines(
            table(LINE_SCHEMA, build_line_rows(lines)), self.FIELDS
        ).drop("line_id")

    def test_casts_fields_leniently(self, table):
        cases = {
            ' {"pay":" 1e3 ","name":" A\\u00e9 ","age":"007"} ': (" Aé ", 7, 1000),
            '{"name":12,"age":30,"pay":2.5}': ("12", 30, 2.5),
            '{"name" : -1.50e0}': ("-1.50e0", None, None),
            r'{"name":"\"name\":1.0"}': ('"name":1.0', None, None),
            '{"name":"","age":30.0,"pay":"NaN"}': ("", None, None),
            '{"Name":"a","age":null,"pay":[1],"more":{"name":"b"}}': (None, None, None),
            "{}": (None, None, None),
        }
        assert_rows(self.parse(table, cases), cases.values())

    def test_requires_exactly_one_valid_object_per_line(self, table):
        lines = [
            "",
            "null",
            "7",
            '[{"name":"a"}]',
            '{"name":"a"',
            "{'name':'a'}",
            '{"pay":NaN}',
        ]
        lines += [
            '{"name":"a"} x',
            '{"name":"a"}{}',
            '{"name":"a"},{}',
            '{"name":"a"}]',
        ]
        assert self.parse(table, [*lines, '{"name":01}']).isEmpty()
