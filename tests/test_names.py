"""Parent names by word position and by the `` x `` sign, for every name shape."""

import pytest

from plumage.functions.names import parent_1, parent_2, regular_shape, split_on_x, word_count, x_position

SHAPES = [
    ("Aus bus x cus", "Aus bus", "Aus cus"),
    ("Aus bus x Dus eus", "Aus bus", "Dus eus"),
    ("Aus bus x Dus e", "Aus bus", "Dus e"),
    ("Aus bus x cus/dus", "Aus bus", "Aus cus/dus"),
    ("Aus bus/cus x Dus eus", "Aus bus/cus", "Dus eus"),
    ("Aus bus x Dus sp.", "Aus bus", "Dus sp."),
    ("Aus bus (Domestic type) x Dus eus", "Aus bus", "type) x"),
    ("Aus bus x cus (Domestic type)", "Aus bus", "cus (Domestic"),
    ("Aus bus x cus (F1 hybrid", "Aus bus", "cus (F1"),
    ("Aus bus", "Aus bus", None),
    ("Aus", None, None),
    (None, None, None),
    ("Aus  bus x cus", "Aus ", "x cus"),
]


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([(s[0],) for s in SHAPES], "SCIENTIFIC_NAME string")


def test_word_position_rule(names):
    got = names.select("SCIENTIFIC_NAME", parent_1("SCIENTIFIC_NAME"), parent_2("SCIENTIFIC_NAME")).collect()
    assert [tuple(r) for r in got] == SHAPES


SPLIT = [
    ("Aus bus x cus", "Aus bus", "Aus cus"),
    ("Aus bus x Dus eus", "Aus bus", "Dus eus"),
    ("Aus bus (Domestic type) x Dus eus", "Aus bus", "Dus eus"),
    ("Aus bus x cus (F1 hybrid)", "Aus bus", "Aus cus"),
    ("Aus bus x cus (F1 hybrid", "Aus bus", "Aus cus"),
    ("Aus bus", "Aus bus", None),
    ("Aus bus x Dus sp.", "Aus bus", "Dus sp."),
    (None, None, None),
]


def test_split_on_x_repairs_bracketed_names(spark):
    df = spark.createDataFrame([(s[0],) for s in SPLIT], "n string")
    p1, p2 = split_on_x("n")
    assert [tuple(r) for r in df.select("n", p1, p2).collect()] == SPLIT


def test_shape_audit_columns(spark):
    df = spark.createDataFrame([("Aus bus x cus",), ("Aus bus (Domestic type) x Dus eus",), ("Aus",)], "n string")
    got = [tuple(r) for r in df.select(word_count("n"), x_position("n"), regular_shape("n")).collect()]
    assert got == [(4, 3, True), (7, 5, False), (1, None, False)]


def test_pair_summary_merges_names_of_one_cross(spark):
    from plumage.operators.parents import hybrid_pair_summary

    rows = [
        ("Aus bus x cus", 5),
        ("Aus cus x bus", 2),
        ("Aus bus x cus (F1 hybrid)", 1),
        ("Aus bus (Domestic type) x Aus cus", 3),
        ("Aus bus x Dus eus", 4),
        ("Aus sp.", 7),
        ("Aus bus x (hybrid", 1),
    ]
    df = spark.createDataFrame(rows, "SCIENTIFIC_NAME string, obs bigint")
    got = {(r.parent_a, r.parent_b): (r.names, r.obs) for r in hybrid_pair_summary(df).collect()}
    assert got == {
        ("Aus bus", "Aus cus"): (4, 11),
        ("Aus bus", "Dus eus"): (1, 4),
        ("Aus sp.", None): (1, 7),
        ("Aus bus x", None): (1, 1),
    }
