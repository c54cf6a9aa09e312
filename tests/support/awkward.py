"""Small tables of edge-case rows that are likely to break a query.

All data is synthetic, including the deliberately corrupted text and bytes.
"""

import json
import random

from tests.support.tables import at

JSON_NAMES = (
    "eventId",
    "action",
    "userId",
    "objectId",
    "bizId",
    "errorMsg",
    "createdAt",
)
COLUMNS = (
    "event_id",
    "action",
    "user_id",
    "object_id",
    "biz_id",
    "error_msg",
    "created_at",
)

ACTIONS = ["pay"] * 6 + ["view_item", "add_to_cart", "checkout"] * 2
ACTIONS += [
    None,
    None,
    None,
    "",
    "Pay",
    "pay ",
    "caf\u00e9",
    "cafe\u0301",
    "é" * 200,
    "x" * 300,
]
MESSAGES = ["disk WARNNING full", "slow warnning query"] * 8 + ["[error]"] * 4
MESSAGES += [
    None,
    "",
    "[error] ",
    "db [ERROR] then [PANIC]",
    'line one\n[panic] "quoted" \\ }{',
    "both WARNNING and [error]",
    "[Error] mixed case",
    "\uff3berror\uff3d full width",
    "disk WARNING full",
    "WARNNING at the start",
    "\tWARNNING\t",
    "\N{FIRE}" * 1020 + "[error]",
    "genuine \ufffd [error]",
]
TIMES = ["2024-02-29 00:00:07.179575", "2024-02-29T00:00:30.120Z"] * 8
TIMES += [
    None,
    "",
    "2024-02-29T05:30:30.12+05:30",
    "2024-02-28T01:00:30-23:00",
    "2024-03-10 02:30:00",
    "1969-12-31 23:59:59.999999",
    "2024-02-30 00:00:00",
    "2024-02-29 24:00:00",
    "2024-02-29 00:00:00.1234567",
    "2024-02-29 00:00:00\n",
    " 2024-02-29 00:00:00",
    "1709164800000",
    "\N{FIRE}",
    "\uffee",
    "2024-02-29T00:00:30.120000+00:00 and more",
]
NON_STRINGS = [
    0,
    0.0,
    7,
    -1.5,
    True,
    False,
    None,
    [1, "a"],
    {"z": {"y": "}"}, "a": 0},
    [],
    {},
]
JSON_LIKE_STRINGS = ["0", "false", "7", "null", "[1]", "{}"]
BROKEN_JSON = [
    "",
    " ",
    "null",
    "17",
    '"[error]"',
    "ping",
    "{'eventId':'x'}",
    '[{"eventId":"x"}]',
    '{"eventId":"x",}',
    '{"eventId":NaN}',
    '{"eventId":01}',
    '{"eventId":"a\tb"}',
    '{"other":"\\x","eventId":"x"}',
    '{"eventId":"x"} trailing',
    '{"eventId":"x"}}',
    '{"eventId":{"a":1}}}',
    '{"eventId":"x"},"body":{"eventId":"y"}',
    'null,"body":{"eventId":"y"}',
]
INVALID_BYTES = [
    b"\xff",
    b"\xe9",
    b"\xe2\x82",
    b"\xf0\x9f\x94",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
]
TICKERS = ["AAA"] * 5 + ["aaa", "B/W", "C.D", "007", "x=1%", "", None]


def make_edge_case_tables(seed=0):
    generator = _RowGenerator(seed)
    return {
        "behavior_events": [
            generator.behavior_event(seq_no) for seq_no in generator.numbers(1500)
        ],
        "event_records": [
            generator.event_record(seq_no) for seq_no in generator.numbers(1200)
        ],
        "http_requests": [
            generator.request(request_id) for request_id in generator.numbers(500)
        ],
        "path_hits": [{"path": "/event", "hits": 2**40}, {"path": "/quiet", "hits": 3}],
        "raw_files": [generator.raw_file(file_index) for file_index in range(90)],
        "alert_deliveries": [
            generator.delivery(seq_no) for seq_no in generator.numbers(400)
        ],
        "stored_alerts": generator.stored_alerts(),
        "tick_records": [
            generator.tick_record(seq_no) for seq_no in generator.numbers(400)
        ],
        "ticks": [generator.tick() for _ in range(300)] * 2,
        "claims": [generator.claim(claim_id) for claim_id in generator.numbers(300)],
        "policyholders": [generator.holder(holder_id) for holder_id in range(60)],
        "model_leaves": MODEL_LEAVES,
    }


def _make_leaf(leaf_id, value, *conditions):
    condition_dicts = [
        dict(zip(("feature", "low", "high", "if_missing"), condition))
        for condition in conditions
    ]
    return {
        "leaf_id": leaf_id,
        "tree_no": leaf_id // 3 + 1,
        "leaf_value": value,
        "tests": condition_dicts,
    }


MODEL_LEAVES = [
    _make_leaf(1, -0.5),
    _make_leaf(
        2, 0.5, ("claim_amount", 100.0, None, False), ("num_witnesses", None, 1.0, True)
    ),
    _make_leaf(
        3,
        -1.25,
        ("claim_amount", None, 100.0, True),
        ("customer_gender_female", 0.5, None, False),
    ),
    _make_leaf(4, 0.75, ("policy_liability", 1.0, 3.0, False)),
    _make_leaf(5, 0.25, ('incident_type_hit "and`run", 2.0', 0.5, None, False)),
    _make_leaf(
        6,
        0.125,
        ("num_witnesses", None, None, False),
        ("channel_y_na", None, 0.5, True),
    ),
    _make_leaf(7, 2.0, ("channel_x_never seen", 0.5, None, True)),
]


class _RowGenerator(random.Random):
    def numbers(self, count):
        """Return unique, non-contiguous IDs in random order, independent of timestamps."""
        return self.sample(range(-50, 10 * count), count)

    def seconds(self):
        """Return an offset in seconds, skewed toward midnight, with ties and exact window boundaries."""
        if self.random() < 0.15:
            return self.randrange(-6, 7) * 1800
        return self.randrange(-12, 24) * 10 + self.choice(
            [0, 0, 0, 0.000001, -0.000001, 3.4567]
        )

    def event(self):
        values = (
            self.choice(
                [f"e{self.randrange(120)}"] * 8 + ["hot"] * 5 + [None, "", "e" * 70]
            ),
            self.choice(ACTIONS),
            self.choice([f"u{self.randrange(60)}"] * 6 + ["crawler"] * 4 + [None, ""]),
            self.choice([f"o{self.randrange(400)}"] * 9 + ["u1", "padded  ", None, ""]),
            self.choice(["b1", "b2", "b3"] * 4 + [None, ""]),
            self.choice(MESSAGES),
            self.choice(TIMES),
        )
        return dict(zip(COLUMNS, values))

    def event_json(self, dirt=0.3):
        fields = list(zip(JSON_NAMES, self.event().values()))
        while self.random() < dirt:
            index = self.randrange(len(fields))
            name, value = fields[index]
            fields[index : index + 1] = self.choice(
                [
                    [(name, self.choice(NON_STRINGS + JSON_LIKE_STRINGS))],
                    [(name, self.choice(NON_STRINGS)), (name, value)],
                    [
                        (name, value),
                        (name.upper(), self.choice(NON_STRINGS + JSON_LIKE_STRINGS)),
                    ],
                    [(name.upper(), value)],
                    [("createdTime", self.choice(TIMES))],
                    [(name, value), ("ext", self.choice(["note  ", "é" * 120, 5]))],
                    [
                        (name, value),
                        (self.choice(["corrupt", "body", ""]), {"action": "inner"}),
                    ],
                ]
            )
        return self.object_text(fields)

    def object_text(self, fields):
        padding = self.choice(["", " "])
        ensure_ascii = self.random() < 0.5
        pairs = (
            f"{json.dumps(name)}{padding}:{padding}{json.dumps(value, ensure_ascii=ensure_ascii)}"
            for name, value in fields
        )
        text = "{" + f",{padding}".join(pairs) + "}"
        if self.random() < 0.1:
            return text.replace("[error", "\\u005berror").replace(
                " WARN", "\\u0020WARN"
            )
        return text

    def payload(self, text):
        mutations = [
            self.choice(BROKEN_JSON),
            text[: self.randrange(len(text))],
            text + text,
            f" \n{text}\r\n\t",
            "{\r" + text[1:],
            "{}",
        ]
        return self.choice(mutations) if self.random() < 0.2 else text

    def with_bad_byte(self, text, probability):
        data = text.encode()
        if self.random() >= probability:
            return data
        offset = self.randrange(len(data) + 1)
        return data[:offset] + self.choice(INVALID_BYTES) + data[offset:]

    def clocks(self):
        arrival = self.seconds()
        return {
            "arrival_ts": at(arrival),
            "row_ts": at(arrival + self.choice([0, 0, 0, 10, 200])),
        }

    def behavior_event(self, seq_no):
        return {"seq_no": seq_no, **self.event(), **self.clocks()}

    def event_record(self, seq_no):
        if self.random() < 0.005:
            outlier_timestamps = {"arrival_ts": at(86400), "row_ts": at(86400)}
            return {
                "seq_no": seq_no,
                "record_key": "",
                "payload": "",
                **outlier_timestamps,
            }
        payload = self.payload(self.event_json())
        return {
            "seq_no": seq_no,
            "record_key": "key",
            "payload": payload,
            **self.clocks(),
        }

    def request(self, request_id):
        return {
            "request_id": request_id,
            "http_method": self.choice(["POST"] * 8 + ["post", "GET"]),
            "path": self.choice(["/event"] * 12 + ["/event/", "/Event", "/é", ""]),
            "body": (
                None
                if self.random() < 0.03
                else self.payload(self.event_json(dirt=0.6))
            ),
            "request_ts": at(self.choice([self.seconds(), 30.1209])),
        }

    def raw_file(self, file_index):
        corruption_rate = self.choice([0, 0.1, 0.3])
        lines = []
        for _ in range(self.choice([0, 1, 1, 2, 6])):
            records = [
                self.event_json(corruption_rate)
                for _ in range(self.choice([0, 1, 1, 7]))
            ]
            if self.random() < corruption_rate:
                records.insert(
                    self.randrange(len(records) + 1), self.choice(BROKEN_JSON)
                )
            lines.append(
                self.with_bad_byte(
                    self.choice(["", "", " \t"]).join(records), 2 * corruption_rate
                )
            )
        line_ending = self.choice([b"\n", b"\r\n"])
        path = (
            f"raw/{file_index % 4}/f {file_index}.gz"
            if file_index % 2
            else f"export/{file_index}.json"
        )
        return {
            "file_path": path,
            "modified_ts": at(self.randrange(3)),
            "content": line_ending.join(lines) + self.choice([b"", line_ending]),
        }

    def delivery(self, seq_no):
        return {
            "seq_no": seq_no,
            "batch_id": self.choice([0, self.randrange(60), self.randrange(60)]),
            "record_id": f"r{self.randrange(50)}",
            "payload": self.with_bad_byte(self.payload(self.event_json()), 0.15),
            "delivered_ts": at(self.seconds()),
        }

    def stored_alerts(self):
        alerts = {}
        for _ in range(150):
            alert = {
                **self.event(),
                "inspected_at": self.choice([None, None, None, "", "today"]),
            }
            if alert["event_id"] is not None and alert["created_at"] is not None:
                alerts[alert["event_id"], alert["created_at"]] = alert
        return list(alerts.values())

    def tick(self):
        arrival = self.randrange(-4, 4) * 900 + self.randrange(-8, 8) * 5
        event_time = at(arrival - self.choice([0, 0, 0.001, 5, 5.001, 65, 2400]))
        return {
            "ticker": self.choice(TICKERS),
            "price": self.choice([None, 0.0, *[round(self.uniform(1, 99), 2)] * 4]),
            "event_time": None if self.random() < 0.05 else event_time,
            "arrival_ts": at(arrival),
        }

    def tick_record(self, seq_no):
        time = at(self.randrange(-30, 30) * 5).strftime("%Y-%m-%dT%H:%M:%S")
        times = [time] * 9 + [f"{time}.9999999999", f"{time}.5", f"{time}Z", f"{time}."]
        times += [
            time.replace("T", " "),
            "2024-02-30T00:00:00",
            "2024-02-29T24:00:00",
            None,
            5,
        ]
        ticker = self.choice(TICKERS + [7, ["a"]])
        prices = [round(self.uniform(1, 99), 2)] * 9 + [7, 1e-9, None, "7", True]
        fields = [
            ("ticker", ticker),
            ("price", self.choice(prices)),
            ("event_time", self.choice(times)),
            self.choice([("lots", 3)] * 6 + [("Price", 1), ("price", "n/a")]),
        ]
        payload = self.payload(
            self.object_text(self.sample(fields, self.choice([3, 4, 4, 4])))
        )
        return {"seq_no": seq_no, "payload": payload, "arrival_ts": at(self.seconds())}

    def claim(self, claim_id):
        return {
            "claim_id": claim_id,
            "policy_id": self.choice([1] * 4 + [self.randrange(70)] * 7 + [None]),
            "incident_month": self.choice([*range(1, 13), None]),
            "num_vehicles": self.choice([1, 2, None]),
            "num_witnesses": self.choice([0, 1, 2, None]),
            "claim_amount": self.choice(
                [100.0, float("nan"), None, *[self.uniform(0, 200)] * 4]
            ),
            "police_report_available": self.choice(["No", "Yes", "yes", "Yes ", None]),
            "incident_type": self.choice(
                ["Theft", "THEFT", 'Hit "and`run", 2.0', " x ", "", None]
            ),
            "collision_type": self.choice(
                ["Rear", "NA", "two\nlines", "back\\slash", None]
            ),
            "incident_severity": self.choice(
                ["Minor"] * 20 + [f"rare {claim_id}", " ", "null"]
            ),
            "channel": self.choice(["Web", "Phone", None]),
            "fraud": self.choice([0] * 6 + [1] * 3 + [2, None]),
        }

    def holder(self, holder_id):
        return {
            "holder_id": holder_id,
            "policy_id": None if holder_id % 29 == 0 else self.randrange(50),
            "customer_age": self.choice([18, 40, 77, None]),
            "months_as_customer": self.randrange(200),
            "num_prior_claims": self.choice([0, 3, None]),
            "annual_premium": self.choice([1e-7, 1234.5, 1e12]),
            "customer_zip": 12345,
            "policy_liability": self.choice(
                ["15/30", "25/50", "30/60", "100/200", "25/50 ", None]
            ),
            "customer_education": self.choice(
                ["Bachelor", "bachelor", "Advanced Degree", None]
            ),
            "customer_gender": self.choice(
                ["Female", "FEMALE", "female ", "Male", "Unkown", None]
            ),
            "policy_region": self.choice(["RÍO Seco", "río seco", "Coast", "", None]),
            "channel": self.choice(["Web", "Agent", None]),
        }
