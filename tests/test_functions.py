"""Column expressions on literal edge cases."""

import pytest
from pyspark.sql import functions as F

from keyforge.functions import json_quote, lenient_base64_text, normalize_line_ends, with_payload
from keyforge.functions.payload import json_values_equal
from keyforge.settings import apply_session_settings

# Payloads made up for the test, with the key, value and reason they must give.
PAYLOADS = [
    ('{"id":"1","name":"ada"}', '"1"', '"ada"', None),
    ('{"id":1,"name":"bo"}', "1", '"bo"', None),
    ('{"id":"2","name":null}', '"2"', "null", None),
    ('{"id":null,"name":"cy"}', "null", '"cy"', None),
    ('{"id":true,"name":"","extra":1}', "true", '""', None),
    ('{"id":"9","name":"Đ<a>\\"q\\""}', '"9"', '"Đ<a>\\"q\\""', None),
    ('{"id":"5","name":"x","name":"y"}', '"5"', '"y"', None),
    (None, None, None, "null_value"),
    ("", None, None, "malformed_json"),
    ('{"id":"8","name":', None, None, "malformed_json"),
    ("[1,2]", None, None, "not_object"),
    ("42", None, None, "not_object"),
    ("null", None, None, "not_object"),
    ('"text"', None, None, "not_object"),
    ('{"id":"3"}', None, None, "missing_field"),
    ('{"name":"di"}', None, None, "missing_field"),
    ('{"ID":"11","name":"h"}', None, None, "missing_field"),
    ('{"id":"4","name":{"z":1, "a":[1, 2]}}', '"4"', '{"a":[1,2],"z":1}', None),
    ('{"id":1000123.0,"name":1e3}', "1000123.0", "1000.0", None),
    ("{'id':'6','name':'ed'}", None, None, "malformed_json"),
    ("{id:7,name:fay}", None, None, "malformed_json"),
    ('\n {"id":"w","name":"s"}\t\r\n', '"w"', '"s"', None),
    ('{"id":"c","name":"a\\tb\\u0001é😀/"}', '"c"', '"a\\tb\\u0001é😀/"', None),
]


def test_payload_rules(spark):
    apply_session_settings(spark)
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAYLOADS)], "i int, t string")
    got = {r.i: (r.kv_key, r.kv_value, r.reason) for r in with_payload(df, "t").collect()}
    for i, (_, k, v, reason) in enumerate(PAYLOADS):
        assert got[i] == (k, v, reason), PAYLOADS[i]


def test_text_render(spark):
    apply_session_settings(spark)
    rows = [('{"id":"1000123","name":"a\\"b"}',), ('{"id":1000123,"name":null}',), ('{"id":"x","name":{"b":1}}',)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r.kv_key, r.kv_value) for r in with_payload(df, "t", render="text").collect()]
    assert got == [("1000123", 'a"b'), ("1000123", "null"), ("x", '{"b":1}')]


BASE64 = [
    ("aGk=", "hi"), ("aGk", "hi"), ("aG k=", "hi"), ("aG!k=", "hi"), ("Pz8+", "??>"), ("Pz8-", "??>"),
    ("aGk=aGk=", "hi"), ("a", ""), ("", ""), ("/w==", "�"), (None, None), ("aGVs\nbG8g\td29y bGQ", "hello world"),
    ("_-8", "��"),
]


def test_lenient_base64(spark):
    df = spark.createDataFrame(BASE64, "e string, want string")
    for r in df.select("want", lenient_base64_text("e").alias("got")).collect():
        assert r.got == r.want


@pytest.mark.parametrize("text,want", [("a\r\nb", "a\nb\n"), ("a\n", "a\n"), ("a\rb\n\n", "a\nb\n\n"), ("x", "x\n")])
def test_line_ends(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(normalize_line_ends("t")).first()[0]
    assert got == want


def test_json_quote_escapes_only_what_json_needs(spark):
    import json

    texts = ['a"b', "c\\d", "tab\there", "ctl\x01", "é😀", "  pad ", "del\x7f"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(json_quote("t")).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in texts]


def test_json_values_equal(spark):
    from keyforge.functions import json_values_equal

    pairs = [
        ('"a"', '"a"', True), ('"a"', '"A"', False), ("1", "1.0", True), ("1e3", "1000", True),
        ("12345678901234567890", "12345678901234567891", False), ('{"a":1,"b":[1,2]}', '{"b":[1,2],"a":1}', True),
        ("{bad", "{bad", True), ("{bad", '{"bad":1}', False), ("null", "null", True), ('"1"', "1", False),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    got = [r[0] for r in df.select(json_values_equal(df["a"], df["b"])).collect()]
    assert got == [w for _, _, w in pairs]


@pytest.mark.parametrize(
    "payload,key",
    [
        ('{"id":12345678901234567890,"name":1}', "12345678901234567890"),
        ('{"id":1234567890123456789012345678901234567890123,"name":1}', "1234567890123456789012345678901234567890123"),
        ('{"id":1000123.0,"name":1}', "1000123.0"),
        ('{"id":{"v":2.0},"name":1}', '{"v":2.0}'),
        ('{"id":"x","id":7,"name":1}', "7"),
        ('{"id":{"a":100000000.0},"name":1}', '{"a":100000000.0}'),
        ('{"id":10000000000000000000.0,"name":1}', "10000000000000000000.0"),
        ('{"id":0.1234567890123456789,"name":1.0}', "0.1234567890123456789"),
        ('{"id":[123456789012345678901234567890123456789012345,1e3],"name":1}', "[123456789012345678901234567890123456789012345,1e3]"),
        ('{"id":-2.50,"name":1}', "-2.5"),
        ('{"id":{"b":" 1.0, 2.0] \\\\\\" 3.0 ","a": 4.0 },"name":1}', '{"a":4.0,"b":" 1.0, 2.0] \\\\\\" 3.0 "}'),
        ('{"id":1.0,"name":1,2.0:3}', None),
        ('{"id":1.0,"name":01.5}', None),
        ('{"id":1.0,"name":[1.5 2.5]}', None),
        ('{"id":1.0 "name":1}', None),
    ],
)
def test_numbers_keep_their_digits_and_fractions(spark, payload, key):
    df = spark.createDataFrame([(payload,)], "t string")
    assert with_payload(df, "t").first().kv_key == key


@pytest.mark.parametrize(
    "a,b,same",
    [
        ("0.00000000001", "0.00000000002", False),
        ("123456789012345678901234567890123456789", "123456789012345678901234567890123456788", False),
        ("1000", "1e3", True),
        ("2.50", "2.5", True),
        ("7.0", "7", True),
        ("12345678901234567890", "1.2345678901234567891e19", False),
        ("12345678901234567890", "1.234567890123456789e19", True),
        ('{"a":1000,"b":[]}', '{"b":[],"a":1e3}', True),
        ('{"a":[1,"2.0"]}', '{"a":[1.0,"2"]}', False),
        ("-0", "0.0", True),
        ("-5", "5", False),
        ('"\\u0041"', '"A"', True),
    ],
)
def test_numbers_compare_by_value(spark, a, b, same):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(json_values_equal(F.col("a"), F.col("b"))).first()[0] is same
