"""Column expressions on hand-made rows, including malformed ones."""

from pyspark.sql import functions as F

from souk.functions import jsonbody as J
from souk.functions.ids import normalize_category_id
from souk.functions.measures import percent_of
from souk.functions.periods import (day_of, event_time_shape, instant_of, local_hour_of, month_of, utc_offset_of,
                                    valid_date, valid_month_start, whole_seconds_between)


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_periods_are_cut_from_text_without_parsing(spark):
    times = ["2024-01-31T23:30:00-07:00", "19/01/2024 02:54", None, "2024-02"]
    assert one_col(spark, times, month_of) == ["2024-01", "19/01/2", None, "2024-02"]
    assert one_col(spark, times, day_of) == ["2024-01-31", "19/01/2024", None, "2024-02"]


def test_utc_offset_of_every_shape(spark):
    times = ["2024-01-19T02:54:18-07:00", "2024-01-19T02:54:18Z", "2024-01-19T02:54:18.123+01:00",
             "2024-01-19T02:54:18.123456-03:30", "2024-01-19T02:54:18", "2024-01-19T02:54:18.123",
             "19/01/2024 02:54", None, "2024-01-19T02:54:18+05:45\n"]
    assert one_col(spark, times, utc_offset_of) == [
        "-07:00", "+00:00", "+01:00", "-03:30", None, None, None, None, None]


def test_event_time_shapes(spark):
    times = [None, "2024-01-19T02:54:18-07:00", "2024-01-19T02:54:18Z", "2024-01-19T02:54:18.123+01:00",
             "2024-01-19T02:54:18.5Z", "2024-01-19T02:54:18", "19/01/2024 02:54", "2024-01-19T02:54:18.+01:00",
             "2024-13-45T99:99:99+01:00"]
    assert one_col(spark, times, event_time_shape) == [
        "null", "offset", "zulu", "fraction", "fraction", "no_offset", "other", "other", "offset"]


def test_local_hour_only_for_date_and_hour_prefix(spark):
    times = ["2024-01-19T02:54:18-07:00", "2024-01-19T23", "19/01/2024 02:54", None, "2024-01-19Tx2"]
    assert one_col(spark, times, local_hour_of) == [2, 23, None, None, None]


def test_instants_and_truncated_delay(spark):
    df = spark.createDataFrame([("2024-01-19T02:54:18-07:00", "2024-01-19T09:54:19.900+00:00"),
                                ("2024-01-19T02:54:18Z", "2024-01-19T02:54:17.5Z"),
                                ("2024-01-19T02:54:18", "2024-01-19T02:54:18Z"),
                                ("2024-02-30T00:00:00Z", "2024-03-01T00:00:00Z")], "e string, p string")
    out = df.select(whole_seconds_between(instant_of("e"), instant_of("p")).alias("d")).collect()
    assert [r.d for r in out] == [1, 0, None, None]


def test_calendar_validation(spark):
    assert one_col(spark, ["2024-02-29", "2023-02-29", "2024-1-05", "junk"], valid_date) == [
        __import__("datetime").date(2024, 2, 29), None, None, None]
    assert [str(x) if x else None for x in one_col(spark, ["2024-01", "2024-13", "24-01"], valid_month_start)] == [
        "2024-01-01", None, None]


def test_category_normalisation_is_applied_once(spark):
    ids = ["CAT.06", "CAT.006", "CAT.x", None, "A.1.2", "CAT."]
    assert one_col(spark, ids, normalize_category_id) == ["CAT.006", "CAT.0006", "CAT.x", None, "A.01.02", "CAT."]


def test_percent_of_zero_and_null_denominators(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 4), (3, None), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(percent_of("a", "b")).collect()]
    assert got[:4] == [25.0, None, None, None]
    assert got[4] == (2 / 3) * 100


def test_json_decoding_by_sender_type(spark):
    # Made-up request bodies for the test, including broken ones.
    bodies = ['{"s": "h\\u00e9llo", "n": 12, "f": 1.5, "b": true, "z": null, "q": "42", "o": {"x": [1]},'
              ' "big": 12345678901, "neg": -3}',
              '  {"s": "x"}  ', '[]', 'null', '', '<html>502</html>', '{"s": "trunc', '{s: 1}', '"text"']
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(J.parse_object("body").alias("o"))
    rows = df.select(
        F.col("o").isNotNull().alias("obj"),
        J.as_text(J.member(F.col("o"), "s")).alias("s"),
        J.as_text(J.member(F.col("o"), "n")).alias("n_text"),
        J.as_int_only(J.member(F.col("o"), "n")).alias("n_int"),
        J.as_int_only(J.member(F.col("o"), "q")).alias("q_int"),
        J.as_int_only(J.member(F.col("o"), "f")).alias("f_int"),
        J.as_int_only(J.member(F.col("o"), "big")).alias("big_int"),
        J.as_int_only(J.member(F.col("o"), "neg")).alias("neg_int"),
        J.as_number_only(J.member(F.col("o"), "f")).alias("f_num"),
        J.as_number_only(J.member(F.col("o"), "q")).alias("q_num"),
        J.as_boolean_only(J.member(F.col("o"), "b")).alias("b"),
        J.as_boolean_only(J.member(F.col("o"), "n")).alias("n_bool"),
        J.as_string_only(J.member(F.col("o"), "n")).alias("n_str"),
        J.as_text(J.member(F.col("o"), "o")).alias("o_text"),
        J.has_key(F.col("o"), "z").alias("z_present"),
        J.has_key(F.col("o"), "absent").alias("absent_present"),
        J.as_text(J.member(F.col("o"), "z")).alias("z"),
    ).collect()
    first = rows[0]
    assert first.obj and first.s == "héllo" and first.n_text == "12" and first.n_int == 12
    assert first.q_int is None and first.f_int is None and first.big_int is None and first.neg_int == -3
    assert first.f_num == 1.5 and first.q_num is None and first.b is True and first.n_bool is None
    assert first.n_str is None and first.o_text == '{"x":[1]}'
    assert first.z_present and not first.absent_present and first.z is None
    assert rows[1].obj and rows[1].s == "x"
    assert [r.obj for r in rows[2:]] == [False] * 7


def test_missing_keys_in_declared_order(spark):
    df = spark.createDataFrame([('{"c": 1, "a": null}',)], "body string")
    got = df.select(J.missing_keys(J.object_keys("body"), ["a", "b", "c", "d"]).alias("m")).first().m
    assert got == ["b", "d"]


def test_strings_are_read_in_one_pass_and_numbers_as_written(spark):
    body = '{"a": "x \\"y\\"", "b": 1.500, "c": {"z": 1,  "y": 2}, "d": null, "e": "{1}"}'
    keys = list("abcde")
    read = spark.createDataFrame([(body,)], "body string").select("body", J.parse_members(keys).alias("o"), J.member_texts(keys).alias("t"))
    row = read.select(*[J.text_under(k, F.col("o").getField(k), F.col("t")).alias(k) for k in keys]).first()
    assert tuple(row) == ('x "y"', "1.500", '{"z":1,"y":2}', None, "{1}")
