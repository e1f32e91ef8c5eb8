import pytest
from pyspark.sql import functions as F

from landfall.operators.flatten import (
    NameCollisionError,
    TooManyKeysError,
    explode_arrays,
    flatten_all_structs,
    flatten_dataframe,
    flatten_maps,
    flatten_structs,
    get_complex_fields,
)
from landfall.operators.nesting import flat_row_count, nest_structs, split_into_tables
from landfall.session import scoped_settings
from tests.support.rows import assert_rows, get_executed_plan, collect_tuples


@pytest.fixture
def ships(spark):
    schema = (
        "id int, hull struct<tons: int, yard: struct<city: string, land: string>>,"
        " calls array<struct<port: string, cargo: array<string>>>"
    )
    rows = [
        (1, (900, ("Kiel", "DE")), [("Oslo", ["salt", "salt"]), ("Riga", ["tar"])]),
        (2, (40, None), [("Cork", []), None]),
        (3, None, None),
    ]
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def mixed(spark):
    schema = (
        "id int, who struct<name: string, flags: map<string, boolean>>, fruits array<string>,"
        " grid map<string, map<string, array<int>>>, items array<map<int, string>>"
    )
    rows = [
        (
            1,
            ("Ida", {"b#": True}),
            ["fig", "plum"],
            {"n": {"x": [1, 2]}},
            [{10: "ten"}, {9: "nine"}],
        ),
        (2, ("Jon", {"a@": False}), [], {"s": {"y": [3]}, "e": None}, None),
    ]
    return spark.createDataFrame(rows, schema)


def test_get_complex_fields_preserves_schema_order(mixed):
    type_names = {
        name: data_type.typeName()
        for name, data_type in get_complex_fields(mixed).items()
    }
    assert list(type_names.items()) == [
        ("who", "struct"),
        ("fruits", "array"),
        ("grid", "map"),
        ("items", "array"),
    ]


def test_flatten_structs_appends_fields_as_last_columns(spark):
    df = spark.createDataFrame(
        [(("x", 5), 1), (None, 2)], "s struct<`a.b`: string, n: int>, id int"
    )
    flat_df = flatten_structs(df, "s")
    assert flat_df.dtypes == [("id", "int"), ("s.a.b", "string"), ("s.n", "int")]
    assert_rows(flat_df, [(1, "x", 5), (2, None, None)])
    assert flatten_structs(df, "s", sep="_").columns == ["id", "s_a.b", "s_n"]


def test_explode_arrays_keeps_rows_with_null_or_empty_arrays(spark):
    df = spark.createDataFrame(
        [([], 1), (None, 2), (["x", None], 3)], "`a.b` array<string>, id int"
    )
    assert_rows(explode_arrays(df, "a.b"), [(1, None), (2, None), (3, "x"), (3, None)])
    indexed_df = explode_arrays(df, "a.b", add_array_index=True)
    assert indexed_df.dtypes == [
        ("id", "int"),
        ("a.b_index", "int"),
        ("a.b[]", "string"),
    ]
    assert_rows(
        indexed_df, [(1, None, None), (2, None, None), (3, 0, "x"), (3, 1, None)]
    )


def test_flatten_maps_creates_one_column_per_key_in_key_order(spark):
    rows = [
        ({"size": "L", "colour": "red"}, 1),
        ({"size": None}, 2),
        ({}, 3),
        (None, 4),
    ]
    df = spark.createDataFrame(rows, "m map<string, string>, `row.id` int")
    flat_df = flatten_maps(df, "m")
    assert flat_df.columns == ["row.id", "m->colour", "m->size"]
    assert_rows(
        flat_df, [(1, "red", "L"), (2, None, None), (3, None, None), (4, None, None)]
    )
    assert flatten_maps(df, "m", "/", keys=["size", "absent"]).columns == [
        "row.id",
        "m/size",
        "m/absent",
    ]


@pytest.mark.parametrize("step", [flatten_structs, explode_arrays, flatten_maps])
@pytest.mark.parametrize("name", ["id", "absent"])
def test_flatten_step_rejects_wrong_type_or_missing_column(ships, step, name):
    with pytest.raises(ValueError, match=f"column '{name}'"):
        step(ships, name)


def test_flattens_all_levels_and_preserves_duplicates(ships):
    flat_df = flatten_dataframe(ships)
    assert flat_df.columns == [
        "id",
        "hull.tons",
        "hull.yard.city",
        "hull.yard.land",
        "calls[].port",
        "calls[].cargo[]",
    ]
    assert_rows(
        flat_df,
        [
            (1, 900, "Kiel", "DE", "Oslo", "salt"),
            (1, 900, "Kiel", "DE", "Oslo", "salt"),
            (1, 900, "Kiel", "DE", "Riga", "tar"),
            (2, 40, None, None, "Cork", None),
            (2, 40, None, None, None, None),
            (3, None, None, None, None, None),
        ],
    )


def test_adds_array_index_at_every_level(ships):
    flat_df = flatten_dataframe(
        ships.drop("hull").filter("id = 1"), add_array_index=True
    )
    assert flat_df.columns == [
        "id",
        "calls_index",
        "calls[].port",
        "calls[].cargo_index",
        "calls[].cargo[]",
    ]
    assert_rows(
        flat_df,
        [
            (1, 0, "Oslo", 0, "salt"),
            (1, 0, "Oslo", 1, "salt"),
            (1, 1, "Riga", 0, "tar"),
        ],
    )


def test_flattens_maps_nested_in_structs_arrays_and_maps(mixed):
    flat_df = flatten_dataframe(mixed)
    assert flat_df.columns == [
        *["id", "who.name", "fruits[]", "who.flags->a@", "who.flags->b#"],
        *["items[]->9", "items[]->10", "grid->n->x[]", "grid->s->y[]"],
    ]
    first_record_rows = [
        (1, "Ida", fruit, None, True, *item, cell, None)
        for fruit in ("fig", "plum")
        for item in ((None, "ten"), ("nine", None))
        for cell in (1, 2)
    ]
    assert_rows(
        flat_df,
        [*first_record_rows, (2, "Jon", None, False, None, None, None, None, 3)],
    )
    assert "Exchange" not in get_executed_plan(flat_df)


def test_sort_columns_orders_by_quoted_name(spark):
    df = spark.range(1).select(
        *(F.lit(1).alias(name) for name in ("ab", "a", "a_x", "a.b"))
    )
    assert flatten_dataframe(df, sort_columns=True).columns == ["a.b", "a_x", "a", "ab"]


def test_rejects_maps_exceeding_max_keys(spark):
    df = spark.range(50).select(F.create_map("id", "id").alias("m"))
    assert len(flatten_dataframe(df, max_keys=50).columns) == 50
    with pytest.raises(TooManyKeysError):
        flatten_dataframe(df, max_keys=49)


def test_rejects_column_name_collisions(spark):
    with pytest.raises(NameCollisionError, match=r"s\.a"):
        flatten_dataframe(
            spark.createDataFrame([(1, (2,))], "`s.a` int, s struct<a: int>")
        )
    with pytest.raises(NameCollisionError, match="a_index"):
        explode_arrays(
            spark.createDataFrame([(1, [2])], "a_index int, a array<int>"),
            "a",
            add_array_index=True,
        )


def test_keys_differing_only_in_case_require_case_sensitive_session(spark):
    df = spark.createDataFrame([({"k": 1, "K": 2},)], "m map<string, int>")
    with pytest.raises(NameCollisionError):
        flatten_dataframe(df)
    with scoped_settings(spark, {"spark.sql.caseSensitive": "true"}):
        assert collect_tuples(flatten_dataframe(df)) == [(2, 1)]


def test_streaming_requires_explicit_map_keys(spark):
    stream_df = (
        spark.readStream.format("rate")
        .load()
        .select(F.create_map("value", F.array("value")).alias("m"))
    )
    assert flatten_dataframe(stream_df, map_keys={"m": [7]}).columns == ["m->7[]"]
    with pytest.raises(ValueError, match="stream"):
        flatten_dataframe(stream_df)
    with pytest.raises(ValueError, match="no entry"):
        flatten_dataframe(stream_df, map_keys={})


def test_unused_nested_fields_are_pruned(spark, ships, tmp_path):
    ships.write.parquet(str(tmp_path / "ships"))
    flat_df = flatten_dataframe(
        spark.read.parquet(str(tmp_path / "ships")).drop("calls")
    )
    assert (
        "ReadSchema: struct<hull:struct<yard:struct<city:string>>>"
        in get_executed_plan(flat_df.select("`hull.yard.city`"))
    )


@pytest.mark.parametrize("table", ["ships", "mixed"])
def test_flat_row_count_matches_flattened_output(request, table):
    df = request.getfixturevalue(table)
    assert_rows(
        df.select("id", flat_row_count(df.schema)),
        collect_tuples(flatten_dataframe(df).groupBy("id").count()),
    )


def test_flatten_and_nest_structs_round_trip(ships):
    restored_df = nest_structs(flatten_all_structs(ships))
    assert restored_df.dtypes == ships.dtypes
    assert_rows(restored_df, collect_tuples(ships))


def test_nest_structs_rejects_name_used_as_both_leaf_and_parent(spark):
    with pytest.raises(ValueError, match="both"):
        nest_structs(spark.createDataFrame([(1, 2)], "a int, `a.b` int"))


def test_child_tables_include_parent_keys(ships):
    tables = split_into_tables(ships, ["id"], "ships")
    assert list(tables) == ["ships", "calls", "calls[].cargo"]
    assert_rows(
        tables["ships"],
        [(1, 900, "Kiel", "DE"), (2, 40, None, None), (3, None, None, None)],
    )
    assert_rows(
        tables["calls"], [(1, 0, "Oslo"), (1, 1, "Riga"), (2, 0, "Cork"), (2, 1, None)]
    )
    assert_rows(
        tables["calls[].cargo"],
        [(1, 0, 0, "salt"), (1, 0, 1, "salt"), (1, 1, 0, "tar")],
    )
