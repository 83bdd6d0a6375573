"""People jobs on JSON lines and roster lines built here."""

import json
import re
from collections import Counter

import pytest

from tests.compare import assert_same, duck
from tidewater.operators.records import Person, person_text, record_schema, with_person
from tidewater.plans import people
from tidewater.sources.people_json import read_json_lines

# Made-up JSON lines: valid, single-quoted, numeric and malformed records.
JSON_LINES = [
    '{"name":"Ana","age":"20"}',
    '{"name":"Bo"}',
    "{'name':'Cy','age':'7.5'}",
    '{"age":19,"name":"Ana","tags":["x"]}',
    '{"name": "Dee"',
    "bare text",
    "",
    "   ",
    '{"age":45.0,"name":"Ed","gender":"m"}',
]


def json_people(spark):
    lines = spark.createDataFrame([(v,) for v in JSON_LINES], "value STRING")
    return read_json_lines(spark, lines)


def test_json_scan_schema_and_corrupt_lines(spark):
    df = json_people(spark)
    assert df.columns == ["_corrupt_record", "age", "gender", "name", "tags"]
    rows = df.collect()
    assert len(rows) == 7
    corrupt = sorted(r._corrupt_record for r in rows if r._corrupt_record is not None)
    assert corrupt == ["bare text", '{"name": "Dee"']
    ages = sorted(r.age for r in rows if r.age is not None)
    assert ages == ["19", "20", "45.0", "7.5"]


def test_age_filter_and_self_join(spark):
    df = json_people(spark)
    kept = sorted(r.name for r in people.older_than(people.valid_people(df)).collect())
    assert kept == ["Ana", "Ana", "Ed"]
    pairs = people.name_self_join(people.valid_people(df)).collect()
    assert len(pairs) == 4 + 1 + 1 + 1


def test_roster_typing_and_record_text(spark):
    # Made-up roster lines, including a header and malformed rows.
    lines = ["id name gender age", "1 a_b m 20", "2 c f", "3 d x 2147483648", "4  e f 30", "5 f m 31 extra", "6\tg m 1"]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(lines)], "path STRING, line_no INT, value STRING")
    typed = with_person(df)
    reasons = {r.value: r.reason for r in typed.collect()}
    assert reasons["id name gender age"] == "bad id"
    assert reasons["2 c f"] == "missing field"
    assert reasons["3 d x 2147483648"] == "bad age"
    assert reasons["4  e f 30"] == "bad age"
    assert reasons["6\tg m 1"] == "missing field"
    ok = typed.where("reason IS NULL").withColumn("record", person_text()).collect()
    assert sorted(r.record for r in ok) == [
        "Person [id=1, name=a_b, gender=m, age=20]",
        "Person [id=5, name=f, gender=m, age=31]",
    ]


def test_udaf_does_not_depend_on_partitioning(spark, sf001):
    a = {tuple(r) for r in people.udaf_name_counts(spark, sf001).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        b = {tuple(r) for r in people.udaf_name_counts(spark, sf001).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert a == b


def test_json_to_parquet_round_trip(spark, sf001, scratch):
    target = f"{scratch}/people"
    first = people.json_to_parquet_query(spark, sf001, name="zhangsan", target=target)
    assert first.count() == 0
    name = people.valid_people(people.people_records(spark, sf001)).where("name IS NOT NULL").first().name
    again = people.json_to_parquet_query(spark, sf001, name=name, target=target)
    expected = people.valid_people(people.people_records(spark, sf001)).where(f"name = '{name}'").count()
    assert again.count() == expected > 0


def test_record_class_gives_the_schema_in_name_order():
    assert record_schema(Person).simpleString() == "struct<age:int,gender:string,id:int,name:string>"


def test_people_report_prints_its_schema_and_returns_rows(spark, sf001, capsys):
    report = people.people_json_report(spark, sf001)
    assert "_corrupt_record: string" in capsys.readouterr().out
    names = report.where("step = 'names'").count()
    assert names == people.people_select_names(spark, sf001).count() > 0
    assert '"age_plus_one":' in report.where("step = 'age_plus_one'").first().result


def test_a_return_to_older_values_is_a_new_version(spark):
    a, b, c = ("ann", "f", 30), ("ann", "F", 30), ("ann", None, 30)
    history = {1: [("f1", 1, a), ("f1", 2, a), ("f1", 7, b), ("f2", 1, b), ("f2", 2, a), ("f3", 1, a), ("f4", 1, c), ("f5", 1, c)], 2: [("f2", 5, a)]}
    rows = [(path, line_no, key, *values) for key, listings in history.items() for path, line_no, values in listings]
    df = spark.createDataFrame(rows, "path string, line_no int, id int, name string, gender string, age int").repartition(3)
    assert sorted(map(tuple, people.entry_versions(df).collect())) == [
        (1, 1, *a, "f1", 1, 2, False), (1, 2, *b, "f1", 7, 2, False), (1, 3, *a, "f2", 2, 2, False), (1, 4, *c, "f4", 1, 2, True), (2, 1, *a, "f2", 5, 1, True),
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_roster_history_matches_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    con.register("roster", people.accepted_roster(spark, tables).toPandas())
    found = people.roster_history(spark, tables)
    assert_same(found, con, people.ENTRY_VERSIONS_SQL)
    assert found.where("current").count() == found.select("id").distinct().count()


def test_numbers_keep_their_literal_text(spark):
    lines = [('{"age": 20.50, "name": "a"}',), ('{"age": 1e2}',), ('{"name": 12345678901234567890123.10, "age": -0}',), ('{"age":\n 7}',)]
    found = read_json_lines(spark, spark.createDataFrame(lines, "value STRING")).collect()
    assert {(r.age, r.name, r._corrupt_record) for r in found} == {("20.50", "a", None), ("1e2", None, None), ("-0", "12345678901234567890123.10", None), ("7", None, None)}


def test_people_from_strings_and_age_groups_on_odd_rows(spark, data_root):
    ages, rows = Counter(), 0
    for (value,) in spark.read.parquet(f"{data_root}/odd/people_json.parquet").select("value").collect():
        if value.strip(" \t\r\n"):
            rows += 1
            try:
                # Numbers stay text; the lines have no single-quoted text that only a lenient parser reads.
                person = json.loads(value, parse_int=str, parse_float=str)
                ages[person.get("age") if isinstance(person, dict) else None] += 1
            except ValueError:
                single = re.search(r"^\{.*'age': ?'([^']*)'.*\}$", value)
                ages[single[1] if single else None] += 1
    assert {r.age: r["count"] for r in people.people_age_groups(spark, f"{data_root}/odd").collect()} == ages
    assert people.json_strings_people(spark, f"{data_root}/odd").count() == rows


def test_the_aggregate_merges_partial_counts(spark, sf001):
    found = people.udaf_name_counts(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") > plan.index("Exchange hashpartitioning(name")  # rows are counted below the shuffle
    rows = spark.createDataFrame([("a",), (None,), ("a",), (None,), ("b",)], "name STRING")
    direct = spark.sql("SELECT name, CountSameName(name) AS n FROM {rows} GROUP BY name", rows=rows)
    assert {r.name: r.n for r in direct.collect()} == {"a": 2, None: 2, "b": 1}
