"""Tests for payload validation, decoding and encoding."""

import hashlib
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from brewflow.functions.payloads import encode
from brewflow.operators.decoding import decode_drinks, read_fields, decode_valid_drinks
from brewflow.operators.publications import (
    build_drink_items,
    build_fanout_items,
    to_untimestamped_records,
)
from brewflow.schemas import DRINK, NUTRITION, PRODUCER_SNAPSHOT, PRODUCT, PRODUCT_TABLE
from tests.helpers import assert_rows_equal, at, to_compact_json, drink, make_df

# The malformed payloads in this file are synthetic test data.
CALORIE_CASES = {
    '{"calories":200}': 200,
    '{"calories":"200"}': 200,
    '{"calories":200.7}': 200,
    '{"calories":-0.9}': 0,
    '{"calories":199.99999999999999999}': 199,
    '{"calories":2e2}': 200,
    '{"calories":2147483647}': 2147483647,
    '{"calories":-2147483648}': -2147483648,
    ' \n{ "other" : [1, {"calories": 1}], "c\\u0061lories" : 7 }\t': 7,
    '{"note":"\\"calories\\":999","calories":3}': 3,
    '{"calories":2147483648}': None,
    '{"calories":1e10}': None,
    '{"calories":1e400}': None,
    '{"calories":" 200"}': None,
    '{"calories":"200\\n"}': None,
    '{"calories":true}': None,
    '{"calories":null}': None,
    '{"calories":[200]}': None,
    '{"Calories":200}': None,
    '{"drink":{"calories":200}}': None,
    '{"calories":200} trailing': None,
    '{"calories":200}]': None,
    '{"calories":200},"end of payload 5c1e0b7d"] junk': None,
    '{"calories":200},"' + hashlib.md5(b'{"calories":200}').hexdigest() + '"]': None,
    '{"calories":200},{"calories":1}': None,
    '{"calories":200,}': None,
    '{"calories":200,"fat":NaN}': None,
    '{"calories":0200}': None,
    '{"calories":200': None,
    '[{"calories":200}]': None,
    "200": None,
    "null": None,
    "": None,
    None: None,
}


def decode_fields(spark, payloads, schema, *field_names):
    records = make_df(
        spark, [(seq, None, payload, at(0)) for seq, payload in enumerate(payloads)]
    )
    return read_fields(records, schema, field_names).select("msg_value", *field_names)


def test_decodes_integer_fields(spark):
    assert_rows_equal(
        decode_fields(spark, CALORIE_CASES, DRINK, "calories"), CALORIE_CASES.items()
    )


def test_decodes_double_and_string_fields(spark):
    cases = [
        ('{"product_name":" caf\\u00e9 \\"x\\"","sugar_g":"4.5"}', ' café "x"', 4.5),
        ('{"product_name":"","sugar_g":5E-2}', "", 0.05),
        ('{"product_name":"12","sugar_g":7}', "12", 7.0),
        ('{"product_name":12,"sugar_g":"NaN"}', None, None),
        ('{"product_name":{"a":"b"},"sugar_g":1e999}', None, None),
        ('{"product_name":null,"sugar_g":"5d"}', None, None),
    ]
    assert_rows_equal(
        decode_fields(
            spark, [case[0] for case in cases], NUTRITION, "product_name", "sugar_g"
        ),
        cases,
    )


def test_decodes_long_fields_without_precision_loss(spark):
    cases = [
        (f'{{"total_bytes":{2**63 - 1}}}', 2**63 - 1),
        (f'{{"total_bytes":{2**63}}}', None),
    ]
    assert_rows_equal(
        decode_fields(
            spark, [case[0] for case in cases], PRODUCER_SNAPSHOT, "total_bytes"
        ),
        cases,
    )


@pytest.mark.parametrize("layout", [DRINK, PRODUCT], ids=["drink", "product"])
def test_compact_and_pretty_printed_json_decode_identically(spark, layout):
    names = [
        "",
        "size",
        "milk:5,",
        "a}b{,",
        "Caffè ☕ 😀",
        'say "calories":1',
        "back\\slash",
        "tab\t",
    ]
    numbers = [0, -1, 5, 999_999_999, 2**31 - 1, -(2**31), 20, 350]
    rows = [
        (name, name, *[n] * 4, 1.5, -0.25, 1e-7, n, n, 1e20, 3.0, 0.1, n)
        for name, n in zip(names, numbers)
    ]
    objects = [dict(zip(layout.names, row)) for row in rows]
    payloads = [to_compact_json(**values) for values in objects] + [
        json.dumps(values, indent=1) for values in objects
    ]
    decoded = decode_fields(spark, payloads, layout, *layout.names).drop("msg_value")
    assert_rows_equal(decoded, [row[: len(layout)] for row in rows] * 2)


def test_status_reports_first_validation_error(spark):
    cases = [
        (None, "not_object"),
        ("[]", "not_object"),
        ("{}", "bad_milk"),
        ('{"milk":"oat","calories":true}', "bad_milk"),
        ('{"milk":0}', "bad_calories"),
        ('{"milk":0,"calories":1}', "ok"),
    ]
    records = make_df(
        spark, [(seq, None, case[0], at(0)) for seq, case in enumerate(cases)]
    )
    assert_rows_equal(decode_drinks(records).select("msg_value", "status"), cases)


def test_strict_mode_raises_even_if_invalid_record_is_filtered_downstream(spark):
    records = make_df(
        spark, [drink(1, 0, calories=300), (42, None, '{"milk":1}', at(0))]
    )
    with pytest.raises(PySparkException, match="seq 42: bad_calories"):
        decode_valid_drinks(records, strict=True).filter(
            F.col("calories") > 200
        ).count()
    assert decode_valid_drinks(records.filter("seq = 1"), strict=True).count() == 1


def test_encoding_uses_minimal_json_escaping(spark):
    products = make_df(
        spark, [(1, 'a"b\\c/\n\x1f\x7f è😀', None, None, 1, 350, None)], PRODUCT_TABLE
    )
    assert to_untimestamped_records(build_drink_items(products)).first().msg_value == (
        '{"product_name":"a\\"b\\\\c/\\n\\u001F\x7f è😀","size":null,'
        '"milk":0,"whip":1,"serv_size_m_l":350,"calories":0}'
    )


def test_fanout_writes_null_for_missing_and_non_finite_numbers(spark):
    products = make_df(
        spark,
        [(1, None, "tall", None, 0, 1, 2, float("nan"), float("-inf"), 0.5)],
        PRODUCT_TABLE,
    )
    payloads = {
        row.topic: json.loads(row.msg_value)
        for row in to_untimestamped_records(build_fanout_items(products)).collect()
    }
    assert list(payloads["drinks-info"].items()) == list(
        zip(DRINK.names, [None, "tall", None, 0, 1, 2])
    )
    assert payloads["nutrition-info"] == dict.fromkeys(NUTRITION.names) | {
        "calories": 2,
        "trans_fat_g": 0.5,
    }


def test_product_encoding_round_trips(spark, data_root):
    products = spark.read.parquet(f"{data_root}/sf0.01/coffee_products.parquet")
    decoded = read_fields(
        products.select("id", encode(PRODUCT).alias("msg_value")), PRODUCT
    )
    assert_rows_equal(decoded.select(*products.columns), products)
