"""Synthetic test data for a small warehouse with many edge cases.

Values come from narrow ranges, so ties, duplicates and boundary values are common. Timestamps have
fractional seconds and cross local day, week and month boundaries. The log is skewed: one user
accounts for a third of it.
"""

from datetime import datetime, timedelta
from random import Random

ANCHOR_TIMES = [
    datetime(2019, 3, 10, 2, 20),
    datetime(2019, 6, 30, 15, 50),
    datetime(2019, 7, 24, 23, 50),
    datetime(2019, 7, 31, 15, 50),
    datetime(2019, 7, 31, 23, 50),
    datetime(2019, 8, 7, 23, 50),
    datetime(2019, 8, 25, 23, 50),
    datetime(2019, 8, 31, 15, 50),
    datetime(2019, 8, 31, 23, 50),
]
REQUEST_GAPS_SECONDS = [
    0,
    0,
    0.000001,
    0.5,
    1,
    59,
    60,
    61,
    299,
    299.999999,
    300,
    300,
    300.000001,
    301,
    900,
    3600,
]
OFFSETS = [0, 299, 599, 599.5, 600, 600, 600.000001, 660, 1800, 4200, 86_400]

USERS = ["", "-", "ann", "ANN", "ann ", "zoë", "zoë", "\U0001f381", *"abcdefghijkl"]
EDGE_CASE_IDS = [
    *(
        "",
        "0001",
        "002",
        "1?ref=push",
        "featured",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "１",
    ),
    *("1,2", "\U0001f381", "￮", "9" * 18, "0" * 18 + "1", "3/details", "/4"),
]
NAMES = [
    *("Tea", "tea", "Tea ", "Thé", "", "NULL", "\\N", "#1", " padded "),
    *('say "hi"', '"', '""', "a,b", "back\\slash\\", "two\nlines", "cr\r\nlf", "\r"),
]
STATUSES = ["redeemed"] * 5 + [
    "issued",
    "issued",
    "expired",
    "Redeemed",
    "redeemed ",
    "",
]
BAD_LOG_TIMES = [
    *(
        "2019-02-29T10:00:00Z",
        "2019-08-01T24:00:00Z",
        "2019-08-01T10:00:60Z",
        "2019-8-1T10:00:00Z",
    ),
    *(
        "2019-08-01T10:00:00",
        "2019-08-01T10:00:00.1234567Z",
        "2019-08-01T10:00:00+0800",
        "-",
    ),
]
BAD_FIELDS = [
    "",
    '""',
    "n/a",
    "-5",
    " 7",
    "1" * 19,
    "2019-02-30 10:00:00 UTC",
    "2019-08-01",
    " ",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def maybe(self, value: object, null_probability: float = 0.05) -> object:
        return None if self.random.random() < null_probability else value

    def number(self, max_value: int) -> int:
        return min(self.random.randint(1, max_value), self.random.randint(1, max_value))

    def time(self) -> datetime:
        return self.pick(ANCHOR_TIMES) + timedelta(seconds=self.pick(OFFSETS))

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def requests(self, num_visits: int) -> list[tuple]:
        rows = []
        for _ in range(num_visits):
            user = self.pick(["kiosk", self.pick(USERS), self.pick(USERS)])
            time = self.time()
            for _ in range(self.random.randint(1, 9)):
                time += timedelta(seconds=self.pick(REQUEST_GAPS_SECONDS))
                method, prefix, max_id = self.pick(
                    [("GET", "/campaigns/", 9)] * 4
                    + [("POST", "/rewards/", 24)] * 3
                    + [
                        ("get", "/campaigns/", 9),
                        ("GET", "/rewards/", 9),
                        ("GET", "/campaigns", 9),
                    ]
                )
                path_id = (
                    self.pick(EDGE_CASE_IDS)
                    if self.random.random() < 0.2
                    else self.number(max_id)
                )
                rows.append((time, method, f"{prefix}{path_id}", user))
        return self.with_copies(rows)

    def log_line(self, request: tuple) -> str:
        time, *fields = request
        minutes, zone = self.pick(
            [(0, "Z"), (480, "+08:00"), (-210, "-03:30"), (0, "-00:00")]
        )
        timestamp = (time + timedelta(minutes=minutes)).isoformat() + zone
        line = " ".join([timestamp, *fields]).replace("\n", "")
        malformed = [
            "",
            " " + line,
            line + " 200",
            line.replace(" ", "\t"),
            line.replace(" ", "  ", 1),
        ]
        return self.pick(
            [line] * 25 + malformed + [f"{self.pick(BAD_LOG_TIMES)} GET / ann"]
        )

    def csv_line(self, row: tuple) -> str:
        fields = []
        for value in row:
            text = f"{value} UTC" if isinstance(value, datetime) else str(value or "")
            text = text.replace("\n", "").replace("\r", "")
            if "," in text or '"' in text or self.random.random() < 0.1:
                text = '"' + text.replace('"', '""') + '"'
            fields.append(
                self.pick(BAD_FIELDS) if self.random.random() < 0.03 else text
            )
        return ",".join(self.pick([fields] * 20 + [fields[:-1], [*fields, ""], []]))

    def csv_file(self, file_name: str, header: str, rows: list[tuple]) -> list[tuple]:
        lines = [header, *map(self.csv_line, rows)]
        return [
            (file_name, line_number, line) for line_number, line in enumerate(lines, 1)
        ]

    def campaign(self, campaign_id: int) -> tuple:
        return campaign_id, self.maybe(self.pick(NAMES), 0.2), self.maybe("active")

    def reward(self, reward_id: int) -> tuple:
        return (
            reward_id,
            self.pick(NAMES),
            self.pick(ANCHOR_TIMES),
            self.maybe(self.number(9), 0.1),
        )

    def transaction(self) -> tuple:
        transaction_id = self.pick([1, self.number(300), 2**40 + self.number(300)])
        return (
            transaction_id,
            self.pick(STATUSES),
            self.time(),
            self.maybe(self.number(24)),
        )

    def pair(self) -> tuple:
        return self.maybe(self.random.randint(1, 10)), self.maybe(
            self.random.randint(1, 24)
        )

    def voucher(self, voucher_id: int, request: tuple) -> tuple:
        time, _, path, user = request
        path_id = path.split("/")[-1]
        reward_id = int(path_id) if path_id.isdigit() else self.number(40)
        issued_at = time + timedelta(
            seconds=self.pick([-0.000001, 0, 2, 60, 60.000001])
        )
        end_times = [
            issued_at + timedelta(seconds=self.pick([-86_400, *OFFSETS, 7e6]))
            for _ in range(2)
        ]
        tier = self.pick(["gold", "Gold", ""])
        category = ["food", "travel", "general"][reward_id % 3]
        values = user, tier, reward_id, category, self.pick([0, 250, 2**33]), issued_at
        return (
            voucher_id,
            *map(self.maybe, values),
            *(self.maybe(end, 0.4) for end in end_times),
        )

    def call(self, call_id: int) -> tuple:
        start, end = self.pick(
            [sorted([self.time(), self.time()])] * 5 + [[self.time()] * 2]
        )
        start, end = self.pick(
            [(start, end)] * 9 + [(end, start), (datetime.min, datetime.max)]
        )
        return call_id, self.maybe(self.number(9)), self.maybe(start), self.maybe(end)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    requests = gen.requests(260)
    campaigns = [gen.campaign(campaign_id) for campaign_id in range(1, 8)]
    rewards = [gen.reward(reward_id) for reward_id in range(1, 21)]
    transactions = gen.with_copies([gen.transaction() for _ in range(700)])

    late_requests = gen.requests(120) + gen.random.sample(requests, 80)
    log_files = ["a.log", "b 10:00.log", "_c.log", "d/e[1].log", "f+%.log"]
    log_lines = [
        (
            file_name,
            line_number,
            gen.log_line(request),
            ANCHOR_TIMES[-1] + timedelta(hours=i // 2),
        )
        for i, file_name in enumerate(log_files)
        for line_number, request in enumerate(late_requests[i :: len(log_files)], 1)
    ]
    exported_rewards = rewards[:9] + [gen.reward(gen.number(26)) for _ in range(25)]
    exported_txns = [gen.transaction() for _ in range(300)] + transactions[:60]
    vouchers = [gen.voucher(i, request) for i, request in enumerate(requests[:450])]
    return {
        "http_log": [
            tuple(gen.maybe(value, 0.02) for value in row) for row in requests
        ],
        "http_log_lines": [*log_lines, ("blank.log", 1, "", ANCHOR_TIMES[0])],
        "http_log_delay": [
            (*row, row[0] + timedelta(days=40)) for row in requests[::7]
        ],
        "campaign": campaigns,
        "reward_campaign": rewards,
        "reward_transaction": transactions,
        "campaign_reward_mapping": gen.with_copies(
            [(1, 1), *(gen.pair() for _ in range(24))]
        ),
        "catalog_csv": [
            *gen.csv_file(
                "campaign.csv", "Id,name,status", [*campaigns[2:], gen.campaign(3)]
            ),
            *gen.csv_file(
                "reward_campaign.csv", 'id,"name, full",,owner', exported_rewards
            ),
            *gen.csv_file(
                "campaign_reward_mapping.csv", "1,2", [gen.pair() for _ in range(40)]
            ),
        ],
        "transaction_csv": [
            *gen.csv_file("one.csv", "id,status,updated_at,reward", exported_txns[::3]),
            *gen.csv_file(
                "two.csv", "5,issued,2019-08-01 10:00:00 UTC,1", exported_txns[1::3]
            ),
            *gen.csv_file("three.csv", "", exported_txns[2::3]),
            *gen.csv_file("header only.csv", "id,status", []),
        ],
        "voucher": gen.with_copies(vouchers),
        "reward_rating": gen.with_copies(
            [
                (gen.pick(USERS), gen.number(40), gen.number(5), gen.time())
                for _ in range(400)
            ]
        ),
        "hotspot_call": [gen.call(call_id) for call_id in range(150)],
    }
