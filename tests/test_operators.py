"""Generic operators: NULL-key conventions, ordering, first row per key, defaults."""

from decimal import Decimal

from aula.operators import relational as R
from aula.operators.ids import assign_dense_ids, assign_sparse_ids
from aula.operators.quality import check_unique, insert_if_absent, key_membership


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_group_sum_conventions(spark):
    df = _df(spark, [("a", 1), ("a", None), (None, 5), ("b", None)], "k string, v long")
    report = {r.k: r.v for r in R.group_sum(df, ["k"], ["v"]).collect()}
    assert report == {"a": 1, "b": 0}
    view = {r.k: r.v for r in R.group_sum(df, ["k"], ["v"], drop_null_keys=False, zero_when_all_null=False).collect()}
    assert view == {"a": 1, "b": None, None: 5}
    assert R.total(df, ["v"]).first().asDict() == {"v": 6, "righe": 4}


def test_group_mean_is_exact(spark):
    df = _df(spark, [("a", Decimal("1.00")), ("a", Decimal("1.01")), ("b", None)], "k string, v decimal(10,2)")
    out = {r.k: r.media_v for r in R.group_mean(df, ["k"], "v").collect()}
    assert out == {"a": 1.01, "b": None}


def test_sort_puts_nulls_last_both_ways(spark):
    df = _df(spark, [("x", None), ("b", 2.0), ("a", 2.0), ("c", 1.0)], "k string, v double")
    assert [r.k for r in R.sort_by(df, "v", True, ["k"]).collect()] == ["c", "a", "b", "x"]
    assert [r.k for r in R.sort_by(df, "v", False, ["k"]).collect()] == ["a", "b", "c", "x"]


def test_dedup_first_keeps_the_first_row_of_each_key(spark):
    rows = [("A", 3, "late"), ("A", 1, "first"), ("B", 2, "only"), (None, 0, "no key")] + [("A", 10 + i, "copy") for i in range(50)]
    out = {r.k: r.v for r in R.dedup_first(_df(spark, rows, "k string, o long, v string"), ["k"], "o").collect()}
    assert out == {"A": "first", "B": "only"}


def test_fill_defaults_null_versus_absent(spark):
    df = _df(spark, [("a", None), ("b", "LAZIO")], "p string, regione string")
    out = R.fill_defaults(df, on_null={"regione": "Non specificata"}, on_absent={"flag": "SI"}).collect()
    assert [(r.regione, r.flag) for r in out] == [("Non specificata", "SI"), ("LAZIO", "SI")]
    kept = R.fill_defaults(df, on_absent={"regione": "X"}).collect()
    assert [r.regione for r in kept] == [None, "LAZIO"]


def test_thresholds_shares_values_and_lookup(spark):
    df = _df(spark, [("a", 85.0), ("b", 90.0), ("c", None), ("d", 70.0)], "k string, p double")
    assert [r.k for r in R.filter_threshold(df, "p", above=85).collect()] == ["b"]
    assert sorted(r.k for r in R.filter_threshold(df, "p", below=85).collect()) == ["d"]
    shares = {r.k: r.s for r in R.share_of_total(df.fillna(0.0), "p", "s").collect()}
    assert abs(sum(shares.values()) - 100.0) < 1e-9
    counts = R.value_counts(_df(spark, [("x",), ("y",), ("x",), (None,)], "v string"), "v").collect()
    assert [(r.v, r.righe, r.posizione) for r in counts] == [("x", 2, 1), ("y", 1, 2)]
    outer = _df(spark, [("P", 1), ("Q", 1)], "p string, y long")
    inner = _df(spark, [("P", 1, 5), ("P", 1, 6)], "p string, y long, t long")
    looked = {r.p: r.tot for r in R.lookup_aggregate(outer, inner, ["p", "y"], "t", "tot").collect()}
    assert looked == {"P": 11, "Q": None}


def test_keys_ids_and_inserts(spark):
    a = _df(spark, [("x",), ("y",), (None,), ("y",)], "k string")
    b = _df(spark, [("y",), ("z",)], "k string")
    flags = {r.key: (r.in_a, r.in_b) for r in key_membership(a, "k", b, "k").collect()}
    assert flags == {"x": (1, 0), "y": (1, 1), "z": (0, 1)}
    assert [r.k for r in check_unique(a.dropna(), ["k"]).collect()] == ["y"]
    assert [r.k for r in insert_if_absent(b, a.dropna().distinct(), ["k"]).collect()] == ["x"]
    many = spark.range(0, 1000).repartition(7)
    dense = [r.i for r in assign_dense_ids(many, "i", 5).collect()]
    assert sorted(dense) == list(range(5, 1005))
    sparse = [r.i for r in assign_sparse_ids(many, "i", 5).collect()]
    assert len(set(sparse)) == 1000 and min(sparse) >= 5


def test_validate_rows_and_foreign_keys(spark):
    from aula.operators.quality import enforce_foreign_keys, validate_rows
    from aula.schemas import FACT_PROGETTI_EU

    rows = [(None, "FESR", "S1"), (2020, "X" * 21, "S1"), (2020, "FSE", "NOPE"), (2020, "FSE", None), (2021, "FESR", "S1")]
    df = spark.createDataFrame(rows, "annoavviso long, tipofondo string, codiceistitutoattualizzato string")
    checked = validate_rows(df, FACT_PROGETTI_EU)
    dim = spark.createDataFrame([("S1",)], "codice_scuola string")
    out = enforce_foreign_keys(checked, [("codiceistitutoattualizzato", dim, "codice_scuola", "unknown school")])
    got = {(r.annoavviso, r.tipofondo, r.codiceistitutoattualizzato): r.reason for r in out.collect()}
    assert got == {
        (None, "FESR", "S1"): "missing value",
        (2020, "X" * 21, "S1"): "too long",
        (2020, "FSE", "NOPE"): "unknown school",
        (2020, "FSE", None): None,
        (2021, "FESR", "S1"): None,
    }


def test_describe_can_use_a_sketch(spark):
    from aula.plans.profile import describe_table

    df = spark.range(1, 1001).selectExpr("id AS v")
    exact = describe_table(df, "t").first()
    approx = describe_table(df, "t", exact=False).first()
    assert (exact.q1, exact.mediana, exact.q3) == (250.75, 500.5, 750.25)
    assert abs(approx.mediana - 500.5) <= 1.5 and approx.conteggio == 1000
