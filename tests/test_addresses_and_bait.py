import unicodedata

from roomlake.plans.agents.queries import detect_bait_listings
from roomlake.plans.duplicates.queries import standardize_addresses
from tests.support import day, listing, collect_sorted_rows, fetch_sql_rows


def test_address_variants_resolve_to_same_standard_address(spark, data_of):
    # All addresses are synthetic.
    variants = [
        "서울시 마포구 가람동 12-3",
        "서울특별시  마포구 가람동 12-3 ",
        "서울 마포구 가람동12-3번지",
        "서울시 마포구 가람동 12-3, 가동",
        "서울시 마포구 가람동 12-3 (강남구 방면)",
        "서울시 마포구 가람동 １２－３",
        "서울시 마포구 가람동 012 - 3" + " 골목 안쪽" * 5000,
        unicodedata.normalize("NFD", "서울시 마포구 가람동 12-3"),
    ]
    expected = dict.fromkeys(variants, ("서울특별시 마포구 가람동 12-3", "text")) | {
        "가람동 12-3": ("서울특별시 마포구 가람동 12-3", "neighbourhood"),
        "": ("서울특별시 마포구 가람동", "position"),
        None: ("서울특별시 마포구 가람동", "position"),
        "중구 가람동 5": ("중구 가람동 5", "unresolved"),
    }
    expected_without_coords = {
        "한물광역시 중구 나루동": ("한물광역시 중구 나루동", "text"),
        "가람도 누리시 겨리파동 산 7": ("가람도 누리시 겨리파동 산7", "text"),
        "서울시 중구 다솜로3가 8-0": ("서울특별시 중구 다솜로3가 8", "text"),
        "문의 바람": (None, "unresolved"),
    }
    rooms = [listing("1", address=address) for address in expected]
    rooms += [
        listing("2", address=address, latitude=None)
        for address in expected_without_coords
    ]
    resolved_df = standardize_addresses(spark, data_of(a_listings=rooms + rooms))
    actual = collect_sorted_rows(
        resolved_df, "address", "standard_address", "resolved_by"
    )
    assert len(actual) == len(rooms)
    assert {row[0]: row[1:] for row in actual} == expected | expected_without_coords


def test_nearly_all_sample_addresses_resolve_to_one_area_per_neighbourhood(
    spark, sample_dir
):
    rooms = standardize_addresses(spark, sample_dir).collect()
    resolved = [room for room in rooms if room.resolved_by != "unresolved"]
    assert len(resolved) >= 0.98 * len(rooms)
    areas = {(room.city, room.district, room.neighbourhood) for room in resolved}
    assert len(areas) == len({room.neighbourhood for room in resolved})


def test_flags_bait_on_one_strong_or_two_weak_signals(spark, data_of):
    known_agent = {"registration_number": "1-001", "agent_name": "가나다"}
    unknown_agent = {"registration_number": "9-999", "agent_name": "라마바"}

    def make_reposts(name, count, **agent):
        shared_fields = {
            "platform": "B",
            "address": f"서울시 마포구 가람동 {name}",
            **agent,
        }
        return [
            listing(name + "+" * n, ds=day(19 - n), **shared_fields)
            for n in range(count)
        ]

    data_dir = data_of(
        agent_registry=[known_agent],
        a_listings=[
            *[listing(str(i), **known_agent) for i in range(12)],
            *[
                listing(f"low{i}", floor="반지하", rent=15, **known_agent)
                for i in range(12)
            ],
            listing("giveaway", rent=15, **known_agent),
            listing("cheap", rent=30, **known_agent),
            listing("cheap stranger", rent=30, **unknown_agent),
            listing(
                "cheap typo", rent=30, registration_number="1001", agent_name="가나타"
            ),
            listing("stranger", rent=None, area=None, **unknown_agent),
        ],
        b_snapshots=make_reposts("thrice", 3, **known_agent)
        + make_reposts("twice", 2, **known_agent),
    )
    signals_df = detect_bait_listings(spark, data_dir)
    assert collect_sorted_rows(
        signals_df.filter("bait_points > 0"), "room_id", "reasons", "is_bait"
    ) == [
        ("cheap", "cheap", False),
        ("cheap stranger", "cheap,unknown_agent", True),
        ("cheap typo", "cheap", False),
        ("giveaway", "cheap", True),
        ("stranger", "unknown_agent", False),
        ("thrice", "reposted", True),
        ("twice", "reposted", False),
    ]


def test_every_sample_listing_is_classified_and_few_are_bait(spark, sample_dir):
    flags = collect_sorted_rows(
        detect_bait_listings(spark, sample_dir), "room_id", "is_bait"
    )
    serving_rows = fetch_sql_rows(
        sample_dir, "publish_serving_listings", "SELECT room_id FROM result"
    )
    assert [row[:1] for row in flags] == sorted(serving_rows)
    assert 0 < sum(is_bait for _, is_bait in flags) < 0.1 * len(flags)


def test_flags_extremely_low_rent_as_bait_in_small_market(spark, data_of):
    rooms = [*[listing(str(i)) for i in range(7)], listing("bait", rent=1)]
    rooms.append(listing("only one of its size", rent=1, area=90.0))
    signals_df = detect_bait_listings(spark, data_of(a_listings=rooms))
    assert collect_sorted_rows(
        signals_df.filter("cost_ratio < 0.5 AND is_bait"), "room_id"
    ) == [
        "bait",
        "only one of its size",
    ]
