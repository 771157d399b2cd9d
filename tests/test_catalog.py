import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import as_rows, duck
from pipecleaner.operators import catalog as cat
from pipecleaner.plans import catalog_jobs as cj
from pipecleaner.plans import duckdb_sql as sql

DEFS = [
    ("A1", "Cover", "Hard to see", "F1"),
    ("A1", "Cover", "Hard to see", "F2"),
    ("A1", "Cover", "Hard to see", "F1"),
    ("A2", "Haste", "Moves first", None),
    ("A3", "Spare", "Never linked", "F1"),
]
LINKS = [
    ("U1", "1", "A1", None, None, None, "Core", None),
    ("U2", "1", "A1", None, None, None, "Faction", None),
    ("U1", "2", "A2", None, None, None, "Core", "6"),
    ("U3", "1", "A9", None, None, None, "Core", None),
    ("U1", "3", None, None, "Rally", "Heals one", "Unit", None),
    ("U2", "2", None, None, "Rally", "Heals one", "Unit", None),
    ("U3", "2", " ", None, "Brace", "Holds ground", "Gear", None),
]


def _inputs(spark):
    defs = spark.createDataFrame(
        [("ds", *r) for r in DEFS], "dataset string, id string, name string, description string, faction_id string"
    )
    links = spark.createDataFrame(
        [("ds", *r) for r in LINKS],
        "dataset string, datasheet_id string, line string, ability_id string, model string, name string, "
        "description string, type string, parameter string",
    )
    return defs, links


def _rows(df):
    return sorted(
        (r.id, r.name, r.description, r.type, tuple(sorted(r.faction_ids))) for r in df.collect()
    )


def test_catalog_worked_case(spark):
    defs, links = _inputs(spark)
    assert _rows(cat.build_catalog(defs, links)) == [
        ("111000001", "Brace", "Holds ground", "Gear", ()),
        ("111000002", "Rally", "Heals one", "Unit", ()),
        ("A1", "Cover", "Hard to see", "Core", ("F1", "F1", "F2")),
        ("A2", "Haste", "Moves first", "Core", ("",)),
    ]


def test_catalog_as_written_has_no_inline_entities(spark):
    defs, links = _inputs(spark)
    assert _rows(cat.build_catalog(defs, links, blank_key_is_null=False)) == [
        ("A1", "Cover", "Hard to see", "Core", ("F1", "F1", "F2")),
        ("A2", "Haste", "Moves first", "Core", ("",)),
    ]


def test_generated_id_collision_fails(spark):
    defs, links = _inputs(spark)
    clash = defs.unionByName(spark.createDataFrame([("ds", "111000002", "X", "Y", "F9")], defs.schema))
    with pytest.raises(PySparkException):
        cat.build_catalog(clash, links).collect()
    dropped = cat.build_catalog(clash, links, on_collision="drop_dataset")
    assert dropped.count() == 0


def test_ranks_are_dense_per_dataset(spark):
    rows = [(f"d{i % 3}", f"n{i:04d}", "", "") for i in range(300)]
    groups = spark.createDataFrame(rows, "dataset string, name string, description string, type string")
    ranked = cat.rank_groups(groups)
    per = ranked.groupBy("dataset").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count("*").alias("n"))
    assert all(r.lo == 1 and r.hi == r.n for r in per.collect())
    exp = {(d, n): i + 1 for d in ("d0", "d1", "d2") for i, n in enumerate(sorted(r[1] for r in rows if r[0] == d))}
    assert {(r.dataset, r.name): r["rank"] for r in ranked.collect()} == exp


@pytest.mark.parametrize(
    "job,query",
    [
        (cj.catalog, sql.ABILITY_CATALOG_SQL),
        (cj.catalog_as_written, sql.ABILITY_CATALOG_AS_WRITTEN_SQL),
        (cj.nested_definitions, sql.NESTED_DEFINITIONS_SQL),
        (cj.deduplicated_definitions, sql.DEDUPLICATED_DEFINITIONS_SQL),
        (cj.inline_content_groups, sql.INLINE_GROUPS_SQL),
        (cj.generated_entities, sql.GENERATED_ENTITIES_SQL),
        (cj.orphan_links, sql.ORPHAN_LINKS_SQL),
        (cj.type_conflicts, sql.TYPE_CONFLICTS_SQL),
        (cj.catalog_counts, sql.CATALOG_COUNTS_SQL),
        (cj.keyed_links, sql.KEYED_LINKS_SQL),
        (cj.unkeyed_links, sql.UNKEYED_LINKS_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_jobs_match_duckdb(spark, data_dir, job, query, scale):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder).toPandas()
    cols = list(got.columns)
    want = duck(folder).execute(query).df()[cols]
    assert as_rows(got, cols) == as_rows(want, cols)


def test_keyed_and_unkeyed_partition_the_links(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = spark.read.parquet(f"{folder}/unit_abilities.parquet").count()
    assert cj.keyed_links(spark, folder).count() + cj.unkeyed_links(spark, folder).count() == total


def test_as_written_ids_are_linked_definition_ids(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ids = cj.catalog_as_written(spark, folder).select("dataset", "id")
    links = cj.keyed_link_types(spark, folder).select("dataset", F.col("ability_id").alias("id"))
    defs = cj.cleaned_definitions(spark, folder).select("dataset", "id")
    linked = defs.intersect(links.unionByName(
        cat.clean_links(spark.read.parquet(f"{folder}/unit_abilities.parquet"))
        .where(F.col("ability_id") == "").select("dataset", F.col("ability_id").alias("id"))
    ))
    assert ids.exceptAll(linked).count() == 0 and linked.exceptAll(ids).count() == 0


def test_hot_keys_are_reduced_before_the_join(spark, data_dir):
    plan = cj.catalog(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_ranks_survive_sampled_range_bounds(spark):
    # Enough rows that the range partitioner samples instead of reading everything.
    from pipecleaner.operators.ranking import rank_within

    df = spark.range(0, 20000, 1, 6).select(
        (F.col("id") % 3).cast("string").alias("g"), ((F.col("id") * 7919) % 20000).alias("k")
    )
    ranked = rank_within(df, ["g"], ["k"], "r", num_partitions=5)
    expected = F.dense_rank().over(Window.partitionBy("g").orderBy("k"))
    bad = ranked.withColumn("want", expected).where(F.col("r") != F.col("want")).count()
    assert bad == 0


def test_project_contract_is_case_sensitive(spark):
    from pipecleaner.operators.columns import map_columns, missing_columns, project_contract

    df = spark.createDataFrame([("1", "x", "y", "extra")], "id string, Name string, link string, more string")
    assert missing_columns(df, ["id", "name", "link"]) == ["name"]
    with pytest.raises(ValueError):
        project_contract(df, ["id", "name", "link"])
    kept = project_contract(df, ["link", "id"])
    assert kept.columns == ["link", "id"] and kept.first() == ("y", "1")
    mapped = map_columns(df, ["Name", "unknown"], lambda c: F.upper(c))
    assert mapped.columns == df.columns and mapped.first()["Name"] == "X"
