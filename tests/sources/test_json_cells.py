"""Tests for JSON cell unnesting, auditing and schema inference."""

import pytest
from pyspark.sql.types import StructType

from tabloom.sources import json_cells
from tests.support import assert_rows_equal

# Synthetic examples of corrupt cells.
MALFORMED_JSON_CELLS = [
    "",
    "[{",
    '[{"id":1},{"id":',
    '{"id":1}',
    '[{"id":1}] x',
    '[{"id":1}][]',
    "[{'id':1}]",
    "null",
    "failed",
]
MALFORMED_JSON_CELLS += [
    '[{"id":1}],"k":1',
    '[{"id":1}],[]',
    '[{"id":1}],null',
    '[{"id":1}]],"k":[1',
    '[{"id":1}],null]}',
]


@pytest.fixture
def cells(table):
    valid_cells = [' [{"name":"a\\"b","id":1,"extra":[{}]},\n{"id":null}] ', "[]", None]
    return table(
        [(1, cell) for cell in valid_cells + MALFORMED_JSON_CELLS],
        "day int, cell string",
    )


@pytest.fixture
def record_type(spark):
    return StructType.fromDDL("id bigint, name string")


def test_only_well_formed_arrays_are_unnested(cells, record_type):
    assert_rows_equal(
        json_cells.unnest_json(cells, "cell", record_type, keep=["day"]),
        [(1, 1, 'a"b'), (1, None, None)],
    )


def test_strict_unnesting_fails_on_malformed_cells_only(table, cells, record_type):
    empty_cells_df = table([(None,), ("[]",)], "cell string")
    assert (
        json_cells.unnest_json(empty_cells_df, "cell", record_type, strict=True).count()
        == 0
    )
    with pytest.raises(Exception, match="Malformed cell in cell"):
        json_cells.unnest_json(cells, "cell", record_type, strict=True).collect()


def test_audit_reports_all_skipped_cells_and_records(cells, record_type):
    inspected_df = json_cells.inspect_cells(
        cells,
        "cell",
        record_type,
        lambda record: record["id"].isNotNull(),
        keep=["day"],
    )
    assert_rows_equal(
        json_cells.audit_counts(inspected_df, ["day"]),
        [
            (
                1,
                "cell",
                3 + len(MALFORMED_JSON_CELLS),
                1,
                len(MALFORMED_JSON_CELLS),
                1,
                2,
                1,
            )
        ],
    )
    expected_rejects = [
        (1, "cell", "malformed_cell", cell) for cell in MALFORMED_JSON_CELLS
    ] + [(1, "cell", "bad_key", "{}")]
    assert_rows_equal(
        json_cells.extract_rejects(inspected_df, ["day"]), expected_rejects
    )


def test_field_types_are_inferred_from_json_literals(table):
    rows = [
        (
            1,
            '[{"whole":1,"point":1.0,"power":1e2,"mixed":1,"quoted":"1","flag":true,"never":null}]',
        ),
        (2, '[{"whole":null,"mixed":true,"Whole":{"inner":1},"note":"\\"fake\\":1"}]'),
        (3, '[{"whole":-5}]'),
        (4, '[{"cut":1}'),
    ]
    expected = [
        ("whole", "bigint", 2, 1, 3),
        ("point", "double", 1, 1, 1),
        ("power", "double", 1, 1, 1),
        ("mixed", "string", 2, 1, 2),
        ("quoted", "string", 1, 1, 1),
        ("flag", "boolean", 1, 1, 1),
        ("Whole", "string", 1, 2, 2),
        ("note", "string", 1, 2, 2),
    ]
    inventory_df = json_cells.field_inventory(
        table(rows, "day int, cell string"), "cell", spans=["day"]
    )
    assert_rows_equal(inventory_df.drop("column_name"), expected)


def test_inferred_schema_merges_fields_across_records(table):
    feed_df = table([('[{"a":1}]',), ('[{"a":2.5,"b":"x"}]',)], "cell string")
    records_df = json_cells.unnest_json(
        feed_df, "cell", json_cells.infer_record_type(feed_df, "cell")
    )
    assert_rows_equal(records_df, [(1.0, None), (2.5, "x")])


def test_integer_beyond_64_bits_is_reported_as_bigint_and_read_as_double(table):
    feed_df = table(
        [(f'[{{"a":{10**23},"b": -{10**50} ,"c":{10**23}.0}}]',)], "cell string"
    )
    types_df = json_cells.field_inventory(feed_df, "cell").select(
        "field_name", "inferred_type"
    )
    assert_rows_equal(types_df, [("a", "bigint"), ("b", "bigint"), ("c", "double")])
    assert_rows_equal(
        json_cells.unnest_json(
            feed_df, "cell", json_cells.infer_record_type(feed_df, "cell")
        ),
        [(1e23, -1e50, 1e23)],
    )


def test_fields_that_differ_only_by_case_can_be_stored(table, output):
    feed_df = table(
        [(7, '[{"note":"small","Note":"capital","Day":1}]')], "day int, cell string"
    )
    records_df = json_cells.unnest_json(
        feed_df, "cell", json_cells.infer_record_type(feed_df, "cell"), keep=["day"]
    )
    stored_row = output.table("records", records_df).first()
    assert stored_row.asDict() == {
        "day": 7,
        "Day_2": 1,
        "Note": "capital",
        "note_2": "small",
    }
