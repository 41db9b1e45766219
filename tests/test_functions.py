import datetime as dt
import decimal
import hashlib

from pyspark.sql import functions as F

from paymart.functions.clock import seconds_of_day
from paymart.functions.text import comparable_user, is_kept_text, normal_form, sha256_digest


def test_kept_text_trims_only_plain_spaces(spark):
    rows = [(None,), ("",), ("   ",), ("\t",), (" ",), ("a ",), ("\n",)]
    df = spark.createDataFrame(rows, "c string")
    kept = [r.c for r in df.where(is_kept_text("c")).collect()]
    assert sorted(kept) == sorted(["\t", " ", "a ", "\n"])


def test_sha256_utf8_digest(spark):
    df = spark.createDataFrame([("abc",), (None,), ("é",)], "c string")
    out = {r.c: r.h for r in df.select("c", F.hex(sha256_digest("c")).alias("h")).collect()}
    assert out["abc"].lower().startswith("ba7816bf")
    assert out[None] is None
    assert len(out["é"]) == 64


def test_seconds_of_day_rounds_half_up_and_wraps(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 8, 30, 0),),
        (dt.datetime(2024, 1, 1, 23, 59, 59, 600000),),
        (dt.datetime(2024, 1, 1, 0, 0, 0, 499000),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    out = [r.s for r in df.select(seconds_of_day("t").alias("s")).collect()]
    assert out == [30600, 0, 0, None]


def test_user_key_ignores_case_and_surrounding_blanks(spark):
    df = spark.createDataFrame([("SVC-X",), ("svc-x ",), (" svc-x",), (None,)], "u string")
    assert {r.k for r in df.select(comparable_user("u").alias("k")).collect()} == {"svc-x", None}


def test_normal_form_folds_case_width_and_space(spark):
    df = spark.createDataFrame([("Straße  OK",), ("STRASSE ok",), ("ＯＫ",)], "c string")
    out = [r.n for r in df.select(normal_form("c").alias("n")).collect()]
    assert out[0] == out[1] == "strasse ok"
    assert out[2] == "ok"


def test_decimal_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("2.3450"),), (decimal.Decimal("-2.3450"),)], "d decimal(19,4)"
    )
    out = [r.r for r in df.select(F.round("d", 2).cast("decimal(18,2)").alias("r")).collect()]
    assert out == [decimal.Decimal("2.35"), decimal.Decimal("-2.35")]


def test_digest_of_other_encodings(spark):
    table = spark.createDataFrame([("é 😀 x",), (None,)], "t string")
    (found,), (none,) = table.select(sha256_digest(F.col("t"), "UTF-16LE")).collect()
    assert bytes(found) == hashlib.sha256("é 😀 x".encode("utf-16-le")).digest() and none is None
