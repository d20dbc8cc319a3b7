import pytest
from pyspark.sql import functions as F

from roadlens.operators import areas as A
from roadlens.operators import packed as PK
from roadlens.plans import areas as PA
from tests.oracle import assert_same, duck, rows_of

CASES = [
    ("passages_with_area", PA.PASSAGES_WITH_AREA_SQL),
    ("area_road_flow", PA.AREA_ROAD_FLOW_SQL),
    ("area_road_flow_salted", PA.AREA_ROAD_FLOW_SALTED_SQL),
    ("counted_concat", PA.COUNTED_CONCAT_SQL),
    ("area_top_roads", PA.AREA_TOP_ROADS_SQL),
    ("flow_level", PA.FLOW_LEVEL_SQL),
    ("summary_area_inner", PA.SUMMARY_AREA_INNER_SQL),
    ("summary_area_lookup", PA.SUMMARY_AREA_LOOKUP_SQL),
    ("filter_area_name", PA.FILTER_AREA_NAME_SQL),
    ("composite_key", PA.COMPOSITE_KEY_SQL),
    ("unsalt_key", PA.UNSALT_KEY_SQL),
    ("pack_records", PA.PACK_RECORDS_SQL),
    ("unpack_records", PA.UNPACK_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    assert_same(getattr(PA, name)(spark, folder), duck(folder), sql)


def test_salted_flow_same_for_any_salt_count(spark, folder):
    plain = sorted(rows_of(PA.area_road_flow_salted(spark, folder, salts=1)))
    for salts in (3, 10, 37):
        assert sorted(rows_of(PA.area_road_flow_salted(spark, folder, salts=salts))) == plain


def test_salt_is_stable_and_in_range(spark, folder):
    a = PA.salt_key(spark, folder, 10)
    b = PA.salt_key(spark, folder, 10)
    assert a.where((F.col("salt") < 0) | (F.col("salt") >= 10)).count() == 0
    assert sorted(rows_of(a)) == sorted(rows_of(b))


def test_unsalt_keeps_underscores(spark):
    # made-up area names with the separators that appear in real names
    rows = spark.createDataFrame([(1, "3_Hao_ping:7"), (2, "12_NATION_0:7"), (3, "0_a:null")], "passage_id long, salted_key string")
    got = {r["passage_id"]: r["road_key"] for r in A.unsalt_keys(rows).collect()}
    assert got == {1: "Hao_ping:7", 2: "NATION_0:7", 3: "a:null"}


def test_counted_concat_counts_and_merges(spark):
    df = spark.createDataFrame([("g", "a"), ("g", "b"), ("g", "a"), ("g", "a=3"), ("g", None)], "g string, t string")
    assert PK.counted_concat(df, ["g"], "t", "out").collect()[0]["out"] == "a=5|b=1"


def test_counted_concat_merge_law(spark, folder):
    p = spark.read.parquet(f"{folder}/passages.parquet").where("area_id is not null and road_id is not null")
    u = p.select("passage_id", "area_id", "road_id", "monitor_id").distinct()
    whole = PK.counted_concat(u, ["area_id", "road_id"], "monitor_id", "m")
    parts = [u.where(F.col("passage_id") % 3 == i) for i in range(3)]
    partial = None
    for part in parts:
        one = PK.split_pieces(PK.counted_concat(part, ["area_id", "road_id"], "monitor_id", "m"), "m", ["area_id", "road_id"])
        partial = one if partial is None else partial.unionByName(one)
    merged = PK.counted_concat(partial, ["area_id", "road_id"], "token", "m")
    assert sorted(rows_of(merged)) == sorted(rows_of(whole))


def test_unpack_skips_malformed_but_keeps_numbers(spark):
    df = spark.createDataFrame([("x", "a=1|bad|=2|b=|c=3=4|d=5")], "k string, s string")
    got = [(r["pos"], r["key"], r["value"]) for r in PK.unpack(df, "s", ["k"]).orderBy("pos").collect()]
    assert got == [(1, "a", "1"), (4, "b", ""), (6, "d", "5")]


def test_unpack_inverts_pack(spark, folder):
    flow = PA.area_road_flow(spark, folder)
    back = (
        PA.unpack_records(spark, folder)
        .groupBy("area_id", "road_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", F.col("value").cast("long")))).alias("m"))
    )
    a = {(r["area_id"], r["road_id"]): dict(r["monitor_infos"]) for r in flow.collect()}
    b = {(r["area_id"], r["road_id"]): dict(r["m"]) for r in back.collect()}
    assert a == b


def test_field_lookup_map_and_replace(spark):
    df = spark.createDataFrame([("a=1|b=2|a=3|junk|c=",)], "s string")
    r = df.select(
        PK.field_of(F.col("s"), "a").alias("a"),
        PK.field_of(F.col("s"), "z").alias("z"),
        PK.as_map(F.col("s")).alias("m"),
        PK.replace_field(F.col("s"), "a", "9").alias("r"),
        PK.replace_field(F.col("s"), "z", "9").alias("same"),
    ).first()
    assert (r["a"], r["z"]) == ("1", None)
    assert r["m"] == {"a": "3", "b": "2", "c": ""}
    assert r["r"] == "a=9|b=2|a=3|junk|c=" and r["same"] == "a=1|b=2|a=3|junk|c="


def test_sql_functions(spark):
    from roadlens.functions.sql import register

    register(spark)
    r = spark.sql("SELECT concat_string_string(NULL, '7', ':') AS k, remove_random_prefix('3_NATION_0:7') AS u, "
                  "random_prefix('x', 10, '1') AS s").first()
    assert r["k"] == "null:7" and r["u"] == "NATION_0:7"
    assert r["s"].endswith("_x") and 0 <= int(r["s"].split("_")[0]) < 10


def test_random_prefix_spreads_one_key(spark):
    from roadlens.functions.sql import register

    register(spark)
    query = "SELECT random_prefix('hot', 10, CAST(id AS STRING)) AS k FROM range(1000) ORDER BY id"
    keys = [r["k"] for r in spark.sql(query).collect()]
    assert set(keys) == {f"{i}_hot" for i in range(10)}
    assert keys == [r["k"] for r in spark.sql(query).collect()]
