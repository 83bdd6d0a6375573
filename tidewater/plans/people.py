"""Jobs over people: a JSON-lines export, space-delimited roster lines and a typed members table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.sql_functions import (
    COUNT_SAME_NAME_SQL,
    counted_parts,
    register_count_same_name,
    register_name_functions,
)
from tidewater.functions.text import decimal_number
from tidewater.operators.history import numbered_versions
from tidewater.operators.joins import self_join
from tidewater.plans.landed import step_rows
from tidewater.operators.records import PERSON_SCHEMA, Person, person_text, record_schema, split_accepted, with_person
from tidewater.session import fresh_subdir
from tidewater.sources.people_json import CORRUPT, read_json_lines
from tidewater.sources.tables import read_table

PEOPLE_COLUMNS = ["age", "gender", "name", "tags"]


def people_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON-lines export parsed with an inferred schema, corrupt lines kept."""
    return read_json_lines(spark, read_table(spark, tables_dir, "people_json"), "value")


def valid_people(people: DataFrame) -> DataFrame:
    """People rows without the corrupt-record column, in the export's field order."""
    return people.select(*[c for c in people.columns if c != CORRUPT])


def with_age_plus_one(people: DataFrame) -> DataFrame:
    return people.withColumn("age_plus_one", decimal_number("age") + F.lit(1.0))


def older_than(people: DataFrame, threshold: float = 19) -> DataFrame:
    """Rows whose numeric age plus one exceeds ``threshold``."""
    return with_age_plus_one(people).where(F.col("age_plus_one") > F.lit(float(threshold))).drop("age_plus_one")


def name_self_join(people: DataFrame) -> DataFrame:
    """Pairs of rows with equal names, both sides' columns prefixed ``l_`` and ``r_``."""
    cols = [c for c in PEOPLE_COLUMNS if c in people.columns]
    joined = self_join(people, ["name"], {c: f"l_{c}" for c in cols}, {c: f"r_{c}" for c in cols})
    return joined.select(*[f"l_{c}" for c in cols], *[f"r_{c}" for c in cols])


def accepted_roster(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``path, line_no, id, name, gender, age`` of typed roster lines; rejected lines go to a quarantine folder."""
    checked = with_person(read_table(spark, tables_dir, "roster_lines"))
    accepted, rejected = split_accepted(
        checked, "reason", ["path", "line_no", "id", "name", "gender", "age"], ["path", "line_no", F.col("value").alias("raw"), "reason"]
    )
    target = quarantine_dir or fresh_subdir(spark, "roster-quarantine")
    rejected.write.mode("overwrite").parquet(target)
    return accepted


def typed_roster(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None, schema: StructType = PERSON_SCHEMA
) -> DataFrame:
    """Roster lines as people of the given schema; rejected lines go to a quarantine folder."""
    return accepted_roster(spark, tables_dir, quarantine_dir).drop("path", "line_no").to(schema)


def entry_versions(listings: DataFrame) -> DataFrame:
    """Every version of each person's entry: ``id, version, name, gender, age, path, line_no, listings, current``.

    ``path`` and ``line_no`` are those of the listing that begins the version.
    """
    values = ["name", "gender", "age"]
    numbered = numbered_versions(listings, "id", "path", "line_no", values)
    begins = F.min(F.struct("path", "line_no", *values)).alias("_begins")
    versions = numbered.groupBy("id", "version").agg(begins, F.count(F.lit(1)).alias("listings"))
    current = F.col("version") == F.max("version").over(Window.partitionBy("id"))
    return versions.select("id", "version", *[f"_begins.{c}" for c in [*values, "path", "line_no"]], "listings", current.alias("current"))


# Jobs over the tables folder.


def people_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people export; its inferred schema is printed, malformed lines are in ``_corrupt_record``."""
    people = people_records(spark, tables_dir)
    people.printSchema()
    return people


def people_select_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the name of each person row."""
    return people_records(spark, tables_dir).select("name")


def people_age_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name with its age plus one as a double (NULL when the age is not a number)."""
    return with_age_plus_one(people_records(spark, tables_dir)).select("name", "age_plus_one")


def people_age_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose age plus one exceeds 19."""
    return older_than(valid_people(people_records(spark, tables_dir))).select(*PEOPLE_COLUMNS)


def people_age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People counted per exact age text; NULL is one group."""
    return people_records(spark, tables_dir).groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def people_name_self_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people table joined with itself on equal names."""
    return name_self_join(valid_people(people_records(spark, tables_dir)))


def json_to_parquet_query(spark: SparkSession, tables_dir: str, name: str = "Andy", target: str | None = None) -> DataFrame:
    """Write the people as Parquet (replacing the folder), then query the folder by path with SQL."""
    folder = target or fresh_subdir(spark, "people-parquet")
    valid_people(people_records(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.sql(
        f"SELECT age, gender, name, tags FROM parquet.`{folder}` WHERE name = :name", args={"name": name}
    )


def json_strings_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A people table made from a distributed collection of JSON strings, selected with SQL."""
    people = read_json_lines(spark, read_table(spark, tables_dir, "people_json").select("value"), "value")
    return spark.sql("SELECT * FROM {people}", people=people)


def people_json_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole people report: shows rows and schema, and returns the rows of every step as ``step, result``."""
    folder = fresh_subdir(spark, "people-report")
    people_records(spark, tables_dir).write.parquet(folder)  # parsed once for all steps
    people = spark.read.parquet(folder)
    people.printSchema()
    people.show()
    valid = valid_people(people)
    return step_rows(
        {
            "rows": people,
            "names": people.select("name"),
            "age_plus_one": with_age_plus_one(people).select("name", "age_plus_one"),
            "age_filter": older_than(valid),
            "age_groups": people.groupBy("age").agg(F.count(F.lit(1)).alias("count")),
            "name_self_join": name_self_join(valid),
        }
    )


def people_text_typed(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Roster lines typed under an explicit schema; people younger than 30 selected with SQL."""
    typed = typed_roster(spark, tables_dir, quarantine_dir)
    return spark.sql("SELECT id, name, gender, age FROM {people} WHERE age < 30", people=typed)


def roster_history(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every version of each person's roster entry, the current one marked."""
    return entry_versions(accepted_roster(spark, tables_dir, quarantine_dir))


def people_records_reflect(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Roster people with id above 2, columns in property-name order, rendered as record text."""
    typed = typed_roster(spark, tables_dir, quarantine_dir, record_schema(Person))
    picked = spark.sql("SELECT * FROM {people} WHERE id > 2", people=typed)
    return picked.withColumn("record", person_text())


def parquet_scan_members(spark: SparkSession, tables_dir: str, threshold: float = 19) -> DataFrame:
    """Members older than ``threshold``, reading the text age as a number."""
    members = read_table(spark, tables_dir, "members")
    return members.where(decimal_number("age") > F.lit(float(threshold))).select("member_id", "name", "age", "gender")


def udf_name_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member name with its UTF-16 length and its tag, through registered SQL functions."""
    register_name_functions(spark)
    members = read_table(spark, tables_dir, "members")
    return spark.sql("SELECT member_id, name, StrLen(name) AS name_len, fun(name, 10) AS tagged FROM {members}", members=members)


def udaf_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members counted per name with the registered mergeable aggregate."""
    register_count_same_name(spark)
    return spark.sql(COUNT_SAME_NAME_SQL, parts=counted_parts(read_table(spark, tables_dir, "members"), "name"))


# Reference SQL (DuckDB dialect) for the members jobs.
TRIMMED_AGE_SQL = "trim(age, " + "(" + " || ".join(f"chr({code})" for code in range(0x21)) + "))"

MEMBERS_OLDER_THAN_19_SQL = f"""
SELECT member_id, name, age, gender FROM members
WHERE regexp_full_match({TRIMMED_AGE_SQL}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND TRY_CAST({TRIMMED_AGE_SQL} AS DOUBLE) > 19
"""

MEMBER_NAME_COUNTS_SQL = "SELECT name, CAST(count(*) AS INTEGER) AS count FROM members GROUP BY name"

MEMBER_NAME_LENGTHS_SQL = """
SELECT member_id, name,
       CAST(length(name) + length(regexp_replace(name, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS name_len,
       coalesce(name, 'null') || '10~' AS tagged
FROM members
"""

# Versions of roster entries over accepted lines ``roster (path, line_no, id, name, gender, age)``.
ENTRY_VERSIONS_SQL = """
WITH o AS (
  SELECT *, lag([name, gender, CAST(age AS VARCHAR)]) OVER w AS before, [name, gender, CAST(age AS VARCHAR)] AS now,
         row_number() OVER w AS place FROM roster WINDOW w AS (PARTITION BY id ORDER BY path, line_no)
),
v AS (
  SELECT *, CAST(sum(CASE WHEN place = 1 OR before IS DISTINCT FROM now THEN 1 ELSE 0 END)
                 OVER (PARTITION BY id ORDER BY place) AS INTEGER) AS version FROM o
)
SELECT id, version, arg_min(name, place) AS name, arg_min(gender, place) AS gender, arg_min(age, place) AS age,
       arg_min(path, place) AS path, arg_min(line_no, place) AS line_no, count(*) AS listings,
       version = max(version) OVER (PARTITION BY id) AS current
FROM v GROUP BY id, version
"""
