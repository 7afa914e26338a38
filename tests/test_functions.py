import math

from pyspark.sql import types as T

from tessera.functions import (
    epoch_millis,
    epoch_seconds,
    geo_point,
    json_decode,
    json_encode,
    letter_tokens,
    pack_array,
    positive_mean,
    row_sum,
    split_on_spaces,
    split_on_whitespace_runs,
    split_whitespace_chars,
    term_tokens,
    uuid_status,
    wall_clock_in_zone,
)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_row_sum_carries_nan_from_the_right(spark):
    got = one(spark, row_sum("a"), [([1.0, float("nan"), 4.0],), ([1.0, 2.0],), ([1.0, None],),
                                    ([float("nan")],)], "a array<double>")
    assert got[0] == 9.0 and got[1] == 3.0 and got[2] is None and got[3] == 0.0


def test_row_sum_nan_zero_mode(spark):
    assert one(spark, row_sum("a", nan="zero"), [([1.0, float("nan"), 4.0],)], "a array<double>") == [5.0]


def test_positive_mean_excludes_nan_null_and_non_positive(spark):
    got = one(spark, positive_mean("a"), [([1.0, 4.0, 4.0],), ([0.0, -1.0],), ([float("nan"), 2.0, None],),
                                         (None,)], "a array<double>")
    assert got[0] == 3.0 and math.isnan(got[1]) and got[2] == 2.0 and got[3] is None


def test_row_arithmetic_over_packed_columns(spark):
    df = spark.createDataFrame([(7, -2, None), (0, 0, 0), (None, None, 5)], "a int, b int, c int")
    rows = df.select(row_sum(v := pack_array(["a", "b", "c"])), positive_mean(v)).collect()
    assert rows[1][0] == 0.0 and math.isnan(rows[1][1])
    assert rows[0][1] == 7.0 and rows[2][1] == 5.0


def test_split_on_spaces_edge_cases(spark):
    got = one(spark, split_on_spaces("v"), [("",), ("   ",), ("a b  ",), ("  a  b",), (None,), ("x",)],
              "v string")
    assert got == [[""], [], ["a", "b"], ["", "", "a", "", "b"], None, ["x"]]


def test_split_whitespace_chars_lowercases_and_keeps_inner_empties(spark):
    got = one(spark, split_whitespace_chars("v"), [("Hi  There\t",), ("",), (" \n",), ("\tA",)], "v string")
    assert got == [["hi", "", "there"], [""], [], ["", "a"]]


def test_split_on_whitespace_runs(spark):
    got = one(spark, split_on_whitespace_runs("v"), [("  a\tb \n c ",), ("   ",), ("",)], "v string")
    assert got == [["a", "b", "c"], [], []]


def test_letter_tokens_drop_tokens_with_digits_or_symbols(spark):
    text = "Hello, WORLD! it's x2y fine-tune #tag @me naïve Ödön ab"
    got = one(spark, letter_tokens("t"), [(text,)], "t string")[0]
    assert got == ["hello", "world", "naïve", "ödön"]


def test_term_tokens_split_on_non_alphanumerics(spark):
    got = one(spark, term_tokens("t"), [("I like #Kafka and Java. scala3!",)], "t string")[0]
    assert got == ["i", "like", "kafka", "and", "java", "scala3"]


def test_uuid_status_cases(spark):
    ids = [
        ("123e4567-e89b-12d3-a456-426655440000",),
        ("c81d4e2e-bcf2-11e6-869b-7df92533d2db",),
        ("C81D4E2E-BCF2-11E6-869B-7DF92533D2DB",),
        ("123e4567-e89b-12d3-a456-42665544000",),  # last group one digit short
        (None,),
        ("123e4567e89b12d3a456426655440000",),
        ("123e4567-e89b-12d3-a456-42665544000g",),
        (" 123e4567-e89b-12d3-a456-426655440000",),
    ]
    df = spark.createDataFrame(ids, "u string")
    rows = df.select(uuid_status("u"), uuid_status("u", strict=True)).collect()
    assert [r[0] for r in rows] == ["valid", "valid", "valid", "valid", "missing", "malformed",
                                    "malformed", "malformed"]
    assert [r[1] for r in rows] == ["valid", "valid", "valid", "malformed", "missing", "malformed",
                                    "malformed", "malformed"]


def test_wall_clock_epochs(spark):
    df = spark.createDataFrame([("2017-01-01 12:23:14",), ("1970-01-01 00:00:00",), ("2017-02-30 00:00:00",),
                                ("2017/01/01 00:00:00",), ("2017-01-01",), (None,)], "d string")
    rows = df.select(epoch_seconds(wall_clock_in_zone("d", "GMT")),
                     epoch_millis(wall_clock_in_zone("d", "GMT"))).collect()
    assert [r[0] for r in rows] == [1483273394, 0, None, None, None, None]
    assert rows[0][1] == 1483273394000


def test_json_decode_lenient_and_strict(spark):
    schema = T.StructType([T.StructField("nick", T.StringType()), T.StructField("level", T.IntegerType()),
                           T.StructField("tags", T.ArrayType(T.StringType()))])
    # Made-up property texts covering each accepted and rejected form.
    texts = ['{"nick": "a", "level": 3, "tags": ["x"]}', "{nick: 'b', level: 4}", '{"nick": "c", "level": ',
             None, '{"nick": "", "tags": []}', '{"nick": "d", "extra": true}', "[1, 2]"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    rows = df.select(json_decode("p", schema, lenient=True).alias("l"),
                     json_decode("p", schema, lenient=False).alias("s")).collect()
    assert [r.l.ok if r.l else None for r in rows] == [True, True, False, None, True, True, False]
    assert [r.s.ok if r.s else None for r in rows] == [True, False, False, None, True, False, False]
    assert rows[1].l.nick == "b" and rows[4].l.nick == "" and rows[4].l.tags == []


def test_json_encode_omit_empty_and_default(spark):
    df = spark.createDataFrame([(1, "", None, [], ["a", None]), (2, " x", "y", ["b"], None)],
                               "id long, a string, b string, c array<string>, d array<string>")
    omit = [r[0] for r in df.select(json_encode(df, ["id", "a", "b", "c", "d"], omit_empty=True)).collect()]
    keep = [r[0] for r in df.select(json_encode(df, ["id", "b"])).collect()]
    assert omit == ['{"id":1,"d":["a",null]}', '{"id":2,"a":" x","b":"y","c":["b"]}']
    assert keep == ['{"id":1,"b":null}', '{"id":2,"b":"y"}']


def test_geo_point_shift_is_unconditional(spark):
    got = one(spark, geo_point("lat", "lon"), [(31.0, -106.0), (1.0, 10.0)], "lat double, lon double")
    assert got == [[31.0, 254.0], [1.0, 370.0]]


def test_pack_array_casts_to_double(spark):
    got = spark.createDataFrame([(1, 2)], "a int, b int").select(pack_array(["a", "b"]).alias("v"))
    assert got.schema["v"].dataType == T.ArrayType(T.DoubleType())
    assert got.first()[0] == [1.0, 2.0]
