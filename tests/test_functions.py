import unicodedata

import pytest
from pyspark.sql import functions as F

from roomlake.functions import addresses, floors, geo, payloads, prices, values
from roomlake.schemas import STRING, VARIANT, record
from tests.support import create_dataframe, listing


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against an input-to-expected mapping."""

    def assert_cases(column_func, cases):
        input_df = create_dataframe(
            spark, [{"text": text} for text in cases], record(text=STRING)
        )
        assert (
            dict(input_df.select("text", column_func(F.col("text"))).collect()) == cases
        )

    return assert_cases


def test_extract_district_prefers_list_order_over_text_position(check):
    decomposed = unicodedata.normalize("NFD", "서울시 마포구")
    check(
        lambda _: addresses.extract_district("text"),
        {
            "중구 옆 강남구": "강남구",
            "한물광역시 중구": "중구",
            decomposed: None,
            "": None,
            None: None,
        },
    )


def test_composed_hangul_matches_nfc_for_all_syllables(check):
    syllables = "".join(map(chr, range(0xAC00, 0xD7A4))) + " 12-3\n😀"
    decomposed = unicodedata.normalize("NFD", syllables)
    check(
        addresses.composed_hangul,
        {decomposed: syllables, "그대로": "그대로", None: None},
    )


def test_floor_label_normalizes_variants_without_trimming(check):
    check(
        floors.floor_label,
        {
            "3": "3층",
            "3층": "3층",
            "03": "03층",
            " 4": " 4",
            "3\n": "3\n",
            "１": "１",
            "": "",
        }
        | {"반지층": "반지하", "옥탑": "옥탑방", None: None},
    )


@pytest.mark.parametrize("strict", [True, False])
def test_floor_levels(check, strict):
    common_cases = {
        "2": "저",
        "3층": "중",
        "14": "중",
        " +15 ": "고",
        "옥탑방": "옥탑",
        "반지층": "반지하",
    }
    null_cases = dict.fromkeys(["고", "저층", "0", "-1", "B1", "", None])
    lenient_cases = {"3/15": "중", "2~3층": "저", "9" * 30: "고"}
    cases = (
        common_cases
        | null_cases
        | (dict.fromkeys(lenient_cases) if strict else lenient_cases)
    )
    check(lambda floor: floors.floor_level(floor, strict=strict), cases)


def test_is_unreadable_floor_flags_only_unparseable_values(check):
    check(
        floors.is_unreadable_floor,
        {
            "B1": True,
            "3/15": True,
            "": True,
            "0": False,
            "고": False,
            "3층": False,
            None: False,
        },
    )


def test_korean_amounts(check):
    check(
        prices.korean_amount,
        {
            "500": 500,
            "500만": 500,
            "1억": 10_000,
            "1억2000": 12_000,
            "2억 500만": 20_500,
        }
        | {"협의": 0, "": 0, "9" * 19 + "억": None, None: None},
    )


def test_whole_number_accepts_only_spreadsheet_integer_formats(check):
    rejected = dict.fromkeys(
        ["2.5", "2.00", "-2", "２", "2\n", "1234567890", "미상", "", None]
    )
    check(values.whole_number, {"2": 2, " 02 ": 2, "120.0": 120} | rejected)


def test_decimal_number_rejects_non_numeric_strings(check):
    rejected = dict.fromkeys(["NaN", "Infinity", "7f", "별도", ""])
    check(values.decimal_number, {"6": 6.0, "-6.5": -6.5, "1.0E2": 100.0} | rejected)


def test_json_body_must_be_a_single_complete_object(check):
    def extract_integer(body):
        payload = payloads.extract_single_object(
            payloads.parse_json_values(body, record(n=VARIANT))
        )
        return payloads.extract_json_integer(payload["n"])

    # Synthetic, deliberately malformed response bodies.
    malformed = [
        '{"n":1',
        '{"n":1} x',
        '{"n":1},{"n":2}',
        '[{"n":1}]',
        "{'n':1}",
        '{"n":1,}',
        "",
    ]
    malformed += [
        '{"n":1}] <html>cut',
        '{"n":1}]',
        '{"n":1}]} x',
        '{"n":1}],"end":true} x',
    ]
    non_integers = ['{"n":"1"}', '{"n":1.0}', '{"n":true}', '{"n":null}', "{}"]
    valid = {
        '{"n":1}': 1,
        ' {\n "\\u006e": -7, "extra": [] }\n': -7,
        '{"n":1,"n":2}': 2,
    }
    check(extract_integer, valid | dict.fromkeys(malformed + non_integers))


@pytest.mark.parametrize(
    ("latitude", "longitude", "expected"),
    [
        (57.64911, 10.40744, "u4pruyd"),
        (42.6, -5.6, "ezs42"),
        (0.0, 0.0, "s00000"),
        (-1e-30, -1e-30, "7zzzzz"),
        (90.0, 180.0, "zzzzzz"),
        (-90.0, -180.0, "000000"),
        (127.0, 37.5, None),
        (float("nan"), 127.0, None),
    ],
)
def test_geohash(spark, latitude, longitude, expected):
    room_df = create_dataframe(
        spark, [listing("1", latitude=latitude, longitude=longitude)]
    )
    assert (
        room_df.select(geo.geohash(len(expected) if expected else 6)).first()[0]
        == expected
    )
