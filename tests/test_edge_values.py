"""Values at the edge of what counts as a number, and rows that a load leaves out."""

from pyspark.sql import functions as F

from quarry.functions.numeric import coerce_whole_number, whole_number_or_null
from quarry.functions.text import is_ascii_digits, month_number
from quarry.plans.variants import clean_variants

from .conftest import data_dir


def test_a_final_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("2001\n", "2\n"), ("2001", "2")], "year string, month string")
    got = df.select(is_ascii_digits(F.col("year")), whole_number_or_null(F.col("year")), month_number(F.col("month"))).collect()
    assert [tuple(r) for r in got] == [(False, None, None), (True, 2001, 2)]


def test_whole_numbers_are_judged_before_rounding(spark):
    cells = ["3.00000000001", "3.0", " 18 ", "2.5", "-4.", ".0", "x", "", None]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert [r[0] for r in df.select(coerce_whole_number(F.col("cell"))).collect()] == [None, 3, 18, None, -4, 0, None, None, None]


def test_build_position_joins_the_cells_as_they_are(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/variant_annotations.parquet").limit(1)
    dotted = lines.withColumn("hg19_pos_1_based", F.lit(".")).withColumn("hg19_chr", F.lit("."))
    assert clean_variants(dotted).first().hg19_chr_pos == "._."


def test_inline_tags_go_only_inside_the_element(spark):
    from quarry.functions.text import strip_inline_tags_in

    # Made-up records for the test.
    cases = {
        "<A><T>x<i>y</i> <sub a='1'>2</sub>&lt;i&gt;</T><b>k</b></A>": "<A><T>xy 2&lt;i&gt;</T><b>k</b></A>",
        "<T k='v'><i/>a</T><i>b</i><T><u>c</u></T>": "<T k='v'>a</T><i>b</i><T>c</T>",
        "<T/><i>b</i>": "<T/><i>b</i>",
        "<Title><i>b</i></Title>": "<Title><i>b</i></Title>",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "xml string, want string")
    for r in df.select("want", strip_inline_tags_in(F.col("xml"), "T").alias("got")).collect():
        assert r.got == r.want
