"""Generate a small rental market dataset with a high rate of edge cases.

Values are sampled from short lists, so ties and duplicate keys are common. All names, addresses
and malformed response bodies are synthetic.
"""

import json
import math
import random
import unicodedata
from datetime import datetime

from roomlake.vocabulary import FACILITIES, FACILITY_COLUMNS
from tests.support import (
    day,
    detail,
    entry,
    id_list_response,
    make_page_response,
    response,
    search,
)

LANDED_DAYS = [day(20), day(21), day(23)]
SNAPSHOT_DAYS = [day(number) for number in (5, 6, 7, 9, 10, 12, 13, 17, 18, 19)]

REGISTRATION_NUMBERS = [
    "1-001",
    "1-001",
    "1-001 ",
    "제1-001호",
    "2-002",
    "3-003",
    "4-004",
    "번호없음",
    "",
    None,
]
AGENT_NAMES = [
    "가나다",
    "가나다",
    "가 나다",
    "가나라",
    "가나",
    "나가다",
    "가나다라",
    "가😀다",
    " ",
    "",
    None,
]
ADDRESSES = [
    *[f"서울시 마포구 가람동 {lot}" for lot in range(4)],
    *[
        "서울시 중구 나루동 1",
        "서울시 중랑구 나루동 2,별관",
        "서울시  강남구 다솜동 3 (관악구 방면)",
    ]
    * 2,
    "서울시 중구 강남구 가람동 가람동",
    unicodedata.normalize("NFD", "서울시 마포구 가람동 1"),
    *["가람동 9", "", None],
]
FLOORS = [
    *["3", "3층"] * 6,
    "1",
    "15층",
    "03",
    " 4",
    "+2",
    "반지층",
    "반지하",
    "옥탑",
    "옥탑방",
]
EDGE_CASE_FLOORS = [
    "고",
    "B1",
    "3/15",
    "0",
    "-1",
    "",
    "3\n",
    "１층",
    "1층2층",
    "12345678901",
]
TITLES = [
    "방",
    "가, 나",
    "가. 나",
    'say "hi" \\',
    "줄\n바꿈\r\n",
    " 😀 ",
    "￿",
    "",
    None,
]


def make_edge_case_tables(seed):
    market = _MarketGenerator(random.Random(seed))
    tables = {
        "a_listings": [market.stored_a() for _ in range(260)],
        "b_snapshots": market.snapshots(),
        "closed_status": [market.label() for _ in range(200)],
        "agent_registry": [market.registry_row() for _ in range(40)],
        "places": [market.place(place_id) for place_id in range(150)],
        "search_requests": [market.request(request_id) for request_id in range(150)],
        "a_cell_responses": market.responses(market.cell_response, 40),
        "a_item_responses": market.responses(market.item_response, 700),
        "a_agent_responses": market.responses(market.agent_response, 25),
        "b_page_responses": market.responses(market.page_response, 160),
        "b_room_responses": market.responses(market.room_response, 600),
        "place_responses": market.responses(market.place_response, 200),
    }
    for name, rows in tables.items():
        if name != "places":
            rows += market.random.sample(rows, len(rows) // 10)
    return tables


class _MarketGenerator:
    def __init__(self, rng):
        self.random = rng
        self.pick = rng.choice

    def mostly(self, common_values, edge_cases):
        return self.pick(common_values if self.random.random() < 0.85 else edge_cases)

    def position(self):
        jittered = (
            37.5 + self.random.gauss(0, 0.0012),
            127.0 + self.random.gauss(0, 0.0015),
        )
        edge_cases = [
            (None, 127.0),
            (0, 0),
            (127.0, 37.5),
            (math.nan, 127.0),
            (33, 132),
            (90, 180),
        ]
        return self.mostly([jittered, jittered, (37.5, 127.0)], edge_cases)

    def room(self, room_id):
        latitude, longitude = self.position()
        return {
            "room_id": room_id,
            "title": self.mostly(TITLES, ["긴" * 1365, "긴" * 1366]),
            "floor": self.mostly(FLOORS, EDGE_CASE_FLOORS),
            "area": self.mostly(
                [20, 20.5, 21, 21.5, 25, 30], [None, math.nan, 0.0, -0.0, 4e3]
            ),
            "deposit": self.mostly([1200, 1200, 1440], [0, -5, 30_000, 2**62]),
            "rent": self.mostly([50, 50, 49], [0, -3, 200, 201, 10**15]),
            "maintenance_fee": self.mostly([5.0], [None, math.nan, 0.0, -0.0, 7.1]),
            "address": self.pick(ADDRESSES),
            "latitude": latitude,
            "longitude": longitude,
            "property_link": self.pick(
                ["https://rooms.example/1", "https://rooms.example/2"]
            ),
            "registration_number": self.pick(REGISTRATION_NUMBERS),
            "agency_name": self.pick(["가람부동산", "가람부동산 ", "", None]),
            "agent_name": self.pick(AGENT_NAMES),
            "direction": self.pick(
                ["S", "NW", "s", "남", "북서", "동", "서향", "", None]
            ),
            **{
                name: self.mostly(
                    [1, 5, 6, 7, 8, 15, 16, 20, 21, 100, 101, 300, 500], [0, None]
                )
                for name in FACILITY_COLUMNS
            },
        }

    def id_a(self):
        return self.random.randrange(1, 180)

    def id_b(self):
        return f"b{self.random.randrange(90)}"

    def edited(self):
        boundary_times = [
            datetime(2024, 7, 19, 23, 59, 59),
            datetime(2024, 7, 20),
            datetime(2024, 7, 21, 5),
        ]
        return self.pick([*boundary_times, datetime(2024, 8, 1), None])

    def stored_a(self):
        room = self.room(str(self.id_a()))
        room[self.mostly(["image_link"], ["deposit", "rent", "floor"])] = None
        return {
            **room,
            "platform": "A",
            "room_type": "원룸",
            "update_at": self.edited(),
        }

    def snapshots(self):
        rows = []
        for room_id in [f"b{i}" for i in range(90)] + ["7", "10"]:
            room = {**self.room(room_id), "platform": "B"}
            start = self.random.randrange(-4, len(SNAPSHOT_DAYS))
            for ds in SNAPSHOT_DAYS[
                max(start, 0) : start + self.random.randrange(5, 14)
            ]:
                for _ in range(self.mostly([1], [0, 0, 2])):
                    changed_column = self.pick(
                        ["room_id", *self.room(room_id), "rent", "deposit"]
                    )
                    room = {
                        **room,
                        changed_column: self.room(room_id)[changed_column],
                        "ds": ds,
                    }
                    rows.append(room)
        reposted = self.random.sample(rows, 10) * 4
        return rows + [
            {**room, "room_id": f"again{i}", "ds": self.pick(SNAPSHOT_DAYS)}
            for i, room in enumerate(reposted)
        ]

    def label(self):
        room_id = self.pick([str(self.id_a()), self.id_b(), self.id_b()])
        status = self.mostly([0, 0, 1], [1, 2])
        ds = self.pick([day(1), day(9), day(10)])
        return {**self.stored_a(), "room_id": room_id, "status": status, "ds": ds}

    def registry_row(self):
        return {
            "registration_number": self.pick(REGISTRATION_NUMBERS),
            "agent_name": self.pick(AGENT_NAMES),
            "agent_code": self.pick(
                ["1", "2", "3", "4", "2.0", " 2", "04", "2.5", "미상", "", None]
            ),
            "certificate_number": self.pick(["7", "7", " ", "", None]),
        }

    def place(self, place_id):
        latitude = 37.5 + self.random.gauss(0, 0.006)
        return {
            "place_id": place_id,
            "category_code": self.mostly(
                ["FD6", "FD6", "CE7", "CS2", "SW8"], ["MT1", "fd6", None]
            ),
            "place_name": self.pick(["가게", None]),
            "latitude": self.mostly([latitude], [37.501, 37.501, None, 127.0]),
            "longitude": self.mostly(
                [127.0 + self.random.gauss(0, 0.006), 127.0], [131.0]
            ),
        }

    def request(self, request_id):
        return search(
            request_id,
            self.mostly(
                ["가람동", "나루동", " 가람동 ", "마포구", "별관"],
                ["%", "가람", "", " ", None],
            ),
            on=self.random.randrange(1, 20),
            visitor_id=self.pick([1, 2, 3, None]),
            max_deposit=self.pick(
                [None, -5, 1199, 1200, 1440, 2**62, self.random.randrange(2000)]
            ),
            max_rent=self.pick([None, 0, 49, 50, self.random.randrange(300)]),
            facilities=self.pick(
                [None, [], ["cafe"], ["store", None, "subway", "store"], ["gym"]]
            ),
            exclude_rooftop=self.pick([True, False, None]),
            exclude_basement=self.pick([True, False, None]),
        )

    def responses(self, make_response, count):
        rows = []
        for _ in range(count):
            row = make_response(
                ds=self.pick(LANDED_DAYS),
                minute=self.pick([0, 0, 9, 10, 240, 241, 1500]),
            )
            body = row["body"]
            malformed_bodies = [
                None,
                "",
                " ",
                "<html>",
                "{}",
                "null",
                body[:-1],
                body + "}",
                f"[{body}]",
            ]
            indented = json.dumps(json.loads(body), indent=1, ensure_ascii=False)
            row["body"] = self.mostly([body, indented], malformed_bodies)
            row["http_status"] = self.mostly([200], [200, None, 429, 500])
            rows.append(row)
        return rows

    def cell_response(self, **metadata):
        ids = [
            self.mostly([self.id_a()], [None, "12", 3.5])
            for _ in range(self.pick([0, 40, 40]))
        ]
        return id_list_response(
            *ids, cell=self.pick(["wydm0", "wydm1", "wydhzw"]), **metadata
        )

    def item_response(self, **metadata):
        room = self.room("")
        position = {"lat": room["latitude"], "lng": room["longitude"]}
        optional_fields = {
            "area": self.mostly(
                [{"전용면적M2": 19.83}, {"전용면적M2": 20}], [None, 5, {}]
            ),
            "floor": {"floor": room["floor"]},
            "manageCost": {"amount": self.pick([5, 7.1, "6", "6.5", "별도", None])},
            "location": None if position["lat"] != position["lat"] else position,
            "jibunAddress": room["address"],
            "addressOrigin": {"localText": "서울시 마포구 가람동"},
            "imageThumbnail": "https://rooms.example/1.jpg",
            "roomDirection": room["direction"],
            "title": room["title"],
            "updatedAt": self.mostly(
                [str(self.edited())], ["2024-02-30 00:00:00", "2024-08-01"]
            ),
        }
        return detail(
            self.mostly([self.id_a()], [self.id_a(), "5", None]),
            rent=self.mostly([50, 60], ["협의", 45.5, None]),
            agent_no=self.pick([1, 2, 3, 4, 5, 6, None]),
            status=self.mostly(["open"], ["close", "OPEN", None]),
            roomType=self.mostly(["원룸", "투룸"], ["쓰리룸", None]),
            serviceType=self.pick(["원룸", "빌라", "오피스텔", "아파트", None]),
            **{
                name: value
                for name, value in optional_fields.items()
                if self.random.random() < 0.9
            },
            **metadata,
        )

    def agent_response(self, **metadata):
        profile = {
            "userName": self.pick(AGENT_NAMES),
            "agentRegid": self.pick(REGISTRATION_NUMBERS),
        }
        return response(
            {"userNo": self.pick([1, 2, 3, 4, 5, "6"]), **profile}, **metadata
        )

    def page_response(self, **metadata):
        prices = [
            "1억2000/50",
            " 1억 500만/ 7 ",
            "1억/70/3",
            "없음/5",
            "500",
            "5/협의",
            "5/4.5",
            None,
        ]
        descriptions = [
            "옥탑, 8m², 관리비 없음",
            "3, 20.5m², 7.5만, 주차 2만",
            "3층, 9m²",
            "1, 여섯 평, 0",
            None,
        ]
        overrides = [
            {"priceTitle": self.pick(prices)},
            {"roomDesc": self.pick(descriptions)},
            {
                "randomLocation": self.pick(
                    [None, {"lat": 37.501}, {"lat": 37.502, "lng": 127.001}]
                )
            },
            {
                "imgUrlList": self.pick(
                    [[], [None], ["https://rooms.example/1.jpg", "2.jpg"]]
                )
            },
        ]
        entries = [
            self.mostly(
                [entry(self.id_b(), **self.pick(overrides))], [entry(None), None, 5]
            )
            for _ in range(self.mostly([4, 8], [0]))
        ]
        return make_page_response(
            self.random.randrange(5),
            *entries,
            crawl_id=self.random.randrange(5),
            **metadata,
        )

    def room_response(self, **metadata):
        agent = {
            "name": "가람부동산",
            "facename": self.pick(AGENT_NAMES),
            "reg_id": self.pick(REGISTRATION_NUMBERS),
        }
        body = {
            "address": self.pick(ADDRESSES),
            "agent": self.mostly([agent], [None]),
            "room": self.mostly([{"direction_str": "남"}, {}], [None, "없음"]),
        }
        kind = self.mostly(["near", "detail"], ["other"])
        return response(body, room_id=self.id_b(), kind=kind, **metadata)

    def place_response(self, **metadata):
        distances = ["85", " 85", "120.0", "120.5", "", "가까움", "1234567890", None]
        documents = [
            {"distance": self.pick(distances)} for _ in range(self.random.randrange(3))
        ]
        body = {
            "meta": {"total_count": self.pick([0, 1, 9, 9, "3", None])},
            "documents": documents,
        }
        code = self.pick([*[facility.code for facility in FACILITIES], "mt1"])
        return response(
            body, room_id=str(self.random.randrange(8)), category_code=code, **metadata
        )
