"""Small edge-case input tables that satisfy only the not-null and unique key constraints.

All data is synthetic, including the deliberately corrupted text. Values are sampled from small
pools to produce key collisions, duplicate rows, and timestamps on and around every boundary.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.time_ids import DAY, HOUR, date_to_sid
from tallyhouse.jobs.fact_sync import FLAGS
from tallyhouse.jobs.feed_load import FEED_AMOUNTS, FEED_COUNTERS
from tallyhouse.session import as_schema
from tallyhouse.sources.inputs import AMOUNT_COLUMNS, COUNTER_COLUMNS, INPUT_SCHEMAS

# Month ends, DST transitions, and the cutoff dates used in the tests.
DAYS_BY_MONTH = {9: (14, 29, 30), 10: (1, 5, 6, 20, 25, 27, 28, 30, 31), 11: (1, 3, 4)}
DAYS = [
    datetime(2024, month, day) for month, days in DAYS_BY_MONTH.items() for day in days
]
FEEDS = (
    "traffic_hourly",
    "conversion_hourly",
    "bid_hourly",
    "billing_daily",
    "audience_daily",
)
DELAYS = (-HOUR, timedelta(0), DAY - timedelta(microseconds=1), DAY, 30 * DAY)
ZONES = (
    *(
        "America/New_York",
        "Australia/Lord_Howe",
        "Asia/Kathmandu",
        "Pacific/Kiritimati",
        "UTC",
    ),
    *("", "utc", " UTC", "+05:00", "Zoné 50%/{a}=*", "it's,late", "007"),
    "__HIVE_DEFAULT_PARTITION__",
)
IDS = (None, -1, 0, 7, 5_000_000_001, 5_000_000_001, 5_000_000_002)
CODES = (None, "", "USD", "USD", "usd", "USD ", "EUR", "JPY", 'É,"\\')
COUNTS = (None, 0, 0, 1, 1, 3, -2, 999, 32_768, 10**12)
MONEY = (
    None,
    *map(Decimal, ("0", "0.000001", "0.0001", "-12.5", "100", "99999999.999999")),
)
MONEY_TEXTS = (
    *(
        None,
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "NaN",
        "١٢",
        "1,5",
        "-0",
        "007",
    ),
    *(
        "0.005",
        "-0.005",
        "1.2345675",
        "99999999.995",
        "999999999999.999999",
        "1" * 13,
        "9" * 45,
    ),
    *("0" * 45 + "1.5", "1." + "0" * 45 + "1"),
)
TIME_TEXTS = (
    *(
        None,
        "",
        "soon",
        "2024-10-31",
        "2024-10-31_07",
        "2024-10-31_23",
        "2024-11-03_01 UTC",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-10-31 07:00:00",
        "2024-02-29",
        "2023-02-29",
        "2024-10-31_24",
    ),
    *(
        "2024-10-31 07:00:60",
        "2024-1-5",
        " 2024-10-31",
        "2024-10-31\n",
        "2024-10-31T07:00:00",
    ),
    *(
        "2024-10-31_7",
        "2024-10-31 UTC",
        "２０２４-10-31",
        "1582-10-10",
        "9999-12-31_23",
    ),
)
ISO_TEXTS = (
    *(
        None,
        "",
        "2024-10-31",
        "2024-03-10T02:30:00.123+0000",
        "2024-03-10T02:30:00.123+0100",
    ),
    *("2024-02-30T02:30:00.123+0000", " 2024-10-31T23:59:59.999+0000\n"),
)
CODE_LISTS = (
    *(None, "", ",", "1", "2", "3", "1,2"),
    *("2,1", "2,1,3", "1,1,2", ",1", "1,", " 1, 2", "4,,1"),
)
FREE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\0",
        "plain",
        " padded ",
        "a\r\nb\n\rc\td\r\0\ne",
        '"',
        '\\"',
        "ends\\",
    ),
    *(
        'say "hi", \\n',
        "\\\\",
        "#remark",
        "\ufeffmark",
        "null",
        "😀 é\u2028",
        "long " * 7000,
    ),
)
NUMBER_TEXTS = (
    *MONEY_TEXTS,
    *(
        "2147483647",
        "2147483648",
        "\t42\n",
        "999.995",
        "1.5E-2",
        "-2e+2",
        "1e400",
        "1e-400",
    ),
)
PARTITIONS = (
    (None, None),
    ("utc_date_sid", None),
    ("", ""),
    *(
        ("utc_date_sid", value)
        for value in ("20231029", "20231030", "20240807", "'20200101'", "")
    ),
    *(
        ("utc_datehour_sid", value)
        for value in ("2023102923", "2024080700", "9" * 19, "-1")
    ),
    *(
        ("instance_month_sid, zone", value)
        for value in ("20230901,'a,b'", "20231001", "1,'")
    ),
    ("zone,utc_date_sid", "''x'',20200101,surplus"),
)
LOG_LINES = (
    *(
        "",
        "  at <3>",
        "a\rb\r",
        "\t",
        "Error: undated",
        "[2024-10-01 00:00] short stamp",
    ),
    *(
        "{} INFO: fine",
        "{} ERROR: Error: a < b",
        "{} ERROR: Error: a < b ",
        "{}Error: close",
        "{}",
    ),
    *(
        "{} Error:",
        "{} ERROR: error: lower",
        "{} ERROR: KeyError: é😀",
        "{} Error: " + "<😀" * 1200,
    ),
)


class EdgeCaseInputs:
    """Generate edge-case records, with one method named after each input table."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.serials = [2**33 + offset for offset in range(160)]
        self.facts = [self._fact(row_sid) for row_sid in range(-20, 380)]

    def hour(self) -> datetime:
        return self.pick(DAYS) + self.pick((0, 3, 4, 9, 12, 13, 18, 22, 23)) * HOUR

    def drawn(self, pool: Sequence, *columns: str) -> dict:
        return {column: self.pick(pool) for column in columns}

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return records + self.random.choices(records[:20], k=len(records) // 4)

    def _keys(self) -> dict:
        id_columns = (
            "platform_id",
            "publisher_account_nk",
            "ad_unit_nk",
            "advertiser_account_nk",
        )
        return self.drawn(IDS, *id_columns, "line_item_nk") | self.drawn(
            CODES, "country_code", "currency"
        )

    def _fact(self, row_sid: int) -> dict:
        event_hour = self.hour()
        partition_hour = self.hour() if self.random.random() < 0.05 else event_hour
        return {
            "row_sid": row_sid,
            "utc_timestamp": event_hour,
            "utc_date_sid": date_to_sid(partition_hour),
            "utc_hour_sid": partition_hour.hour,
            "platform_timezone": self.pick(ZONES if row_sid % 8 == 0 else ZONES[:4]),
            "loaded_at": event_hour + self.pick(DELAYS),
            **self._keys(),
            **self.drawn(COUNTS, *COUNTER_COLUMNS),
            **self.drawn(MONEY, *AMOUNT_COLUMNS),
        }

    def hourly_fact(self) -> list[dict]:
        return self.facts

    def feed_datasets(self) -> list[dict]:
        return [self._dataset(serial) for serial in self.serials]

    def _dataset(self, serial: int) -> dict:
        feed = self.pick((FEEDS[0], *FEEDS))
        start = self.pick(DAYS)
        duration = DAY
        interval_format = "%Y-%m-%d"
        if feed.endswith("hourly"):
            start = datetime(2024, 10, 27, 20) + self.pick((*range(8), 27, 96)) * HOUR
            duration, interval_format = HOUR, "%Y-%m-%d_%H"
        files = [
            self.drawn((None, 0, 1), "file_index", "record_count")
            | self.drawn((None, "", "a", "b,c"), "locator")
            for _ in range(self.pick((0, 1, 1, 1, 3)))
        ]
        is_recent = serial > self.serials[-30]
        return {
            "dataset_serial": serial,
            "feed_name": feed,
            "revision": self.pick((0, 1)),
            "dataset_status": (
                self.pick(("READY", "ready", None)) if is_recent else "READY"
            ),
            "readable_interval": self.pick(
                (start.strftime(interval_format),) * 9 + ("garbled",)
            ),
            "start_timestamp": start,
            "end_timestamp": start + duration * self.pick((1, 1, 1, 1, 2, 0)),
            "date_created": self.pick(
                (start, start + 2 * DAY, datetime(2024, 11, 4, 22, 59))
            ),
            "record_count": self.pick((0, 1, 1, 2)),
            "data_size": 0,
            "feed_schema": self.pick(
                (None, *({"version_no": n} for n in (None, 1, 2, 3, 4)))
            ),
            "data_files": files,
        }

    def feed_rows(self) -> list[dict]:
        return self.with_repeats(
            [
                self._keys()
                | self.drawn((*self.serials, -1, 2**40), "dataset_serial")
                | self.drawn(TIME_TEXTS, "ds_interval")
                | self.drawn(
                    (*CODE_LISTS, "1234567890,01,x"), "carrier_codes", "content_topics"
                )
                | self.drawn(FREE_TEXTS[:-1], "device_type", "page_url")
                | self.drawn(COUNTS, *FEED_COUNTERS)
                | self.drawn(MONEY_TEXTS, *FEED_AMOUNTS)
                for _ in range(480)
            ]
        )

    def revenue_patches(self) -> list[dict]:
        return self.with_repeats(
            [
                {"patch_id": patch_id, "row_sid": self.random.randrange(-30, 390)}
                | self.drawn(DAYS[:3], "adjusted_at")
                | self.drawn(MONEY, *AMOUNT_COLUMNS)
                for patch_id in range(-5, 400)
            ]
        )

    def rollup_state(self) -> list[dict]:
        default_flags = dict(zip(FLAGS, (0, 1, 1, 0, 0)))
        return [
            {"store_name": store, "rs_utc_hour": hour}
            | default_flags
            | self.drawn((None, 0, 1), self.pick(FLAGS))
            for store in ("master", "target", "other")
            for hour in sorted({self.hour() for _ in range(200)})
        ]

    def platform_dim(self) -> list[dict]:
        zones = (ZONES[0], ZONES[1], self.pick(ZONES[5:]), None, ZONES[2])
        return [
            {
                "platform_id": platform_id,
                "timezone": zone,
                "epoch": self.pick((1, 7000, 7001)),
            }
            for platform_id, zone in zip((5_000_000_001, 7, 0, -1, 99), zones)
        ]

    def line_item_history(self) -> list[dict]:
        return self.with_repeats(
            [
                {
                    "history_id": history_id,
                    "modified_datetime": self.pick((None, self.hour())),
                }
                | self.drawn(IDS[2:], "line_item_nk")
                | self.drawn(IDS, "platform_id", "advertiser_account_nk")
                | self.drawn((1, 2, 3), "version_no")
                | self.drawn((0, 5999, 6000, 6999, 7000, 7001, 10_000), "epoch")
                | self.drawn((None, *ZONES), "advertiser_timezone")
                | self.drawn(FREE_TEXTS[:-1], "line_item_name")
                | self.drawn(
                    (None, "CPD", "CPD", "CPD", "cpd", "CPM"), "pricing_model_code"
                )
                | self.drawn((*MONEY, Decimal("999999999999.999999")), "price")
                | self.drawn(
                    (None, date(2024, 3, 10), date.max), "start_date", "end_date"
                )
                for history_id in range(90)
            ]
        )

    def carrier_dim(self) -> list[dict]:
        return [
            {"carrier_sid": sid, "created_datetime": DAYS[0]}
            | self.drawn((None, "", "North", "South"), "carrier_name")
            | self.drawn(CODE_LISTS[:7], "carrier_codes")
            for sid in range(-3, 7)
        ]

    def rate_lines(self) -> list[dict]:
        days = ("20240930", "20241005", "20241006", "20241101", "20240231")
        base_currencies = ("USD", "EUR", "JPY")
        file_names = [
            f"currency_rate-{day}-{currency}.csv"
            for day in days
            for currency in base_currencies
        ]
        file_names += [
            "currency_rate-20241027-eur.csv",
            "currency_rate-20241028-EUR.csv.part",
            "notes",
        ]
        return [
            {
                "file_name": name,
                "line_no": line_no,
                "line_text": self._rate_line(name[-7:-4]),
            }
            for name in file_names
            for line_no in self.random.sample(range(1, 12), self.pick((1, 3, 8)))
        ]

    def _rate_line(self, base_currency: str) -> str:
        fields = [
            self.pick(
                (
                    *[base_currency] * 6,
                    "",
                    " ",
                    "\t",
                    "\0",
                    "x\r",
                    "#",
                    '"EUR',
                    " EUR",
                    "\ufeff",
                )
            ),
            self.pick(("USD", "USD", "USD", "", 'US"D"', "USD ", "\\")),
            self.pick([text for text in TIME_TEXTS[1:] if "\n" not in text]),
            self.pick(
                ("1.25", "0.007", "3", "0", "", "-1", "1.", "1e2", " 2", "0.1234567891")
            ),
            "1.5",
            "extra",
        ]
        return ",".join(fields[: self.pick((0, 1, 3, 4, 5, 5, 5, 6))])

    def crm_accounts(self) -> list[dict]:
        account_ids = ["", " a1", "é\n,", *(f"a{number}" for number in range(120))]
        address_fields = ("street", "city", "postal_code", "country")
        return [
            {"account_id": account_id, "is_active": self.pick((None, True, False))}
            | self.drawn(
                (None, "unknown", self.pick(account_ids), *[account_ids[n - 1]] * 12),
                "parent_id",
            )
            | self.drawn(
                (None, self.drawn(FREE_TEXTS[:-1], *address_fields)), "billing_address"
            )
            | self.drawn((None,) * 20 + IDS, "advertiser_account_nk")
            | self.drawn(FREE_TEXTS, "account_name", "description")
            | self.drawn(NUMBER_TEXTS, "employees", "annual_revenue", "discount_pct")
            | self.drawn(ISO_TEXTS, "created_date")
            | self.drawn(TIME_TEXTS, "renewal_date", "last_activity")
            for n, account_id in enumerate(account_ids)
        ]

    def partition_status(self) -> list[dict]:
        fact_partitions = [
            (
                "utc_date_sid,utc_hour_sid,platform_timezone",
                "{utc_date_sid},{utc_hour_sid},'{platform_timezone}'".format(**fact),
            )
            for fact in self.facts[:12]
        ]
        grace_period_cutoff = datetime(2024, 11, 2)
        return [
            {
                "status_id": status_id,
                "file_path": f"/made/up/{self.random.randrange(120)}",
            }
            | dict(
                zip(
                    ("partition_key", "partition_value"),
                    self.pick((*PARTITIONS, *fact_partitions)),
                )
            )
            | self.drawn(
                ("mart.hourly_fact", "mart.hourly_fact", "Mart.é", "*"), "table_name"
            )
            | self.drawn((0, 0, 0, 1, 1, 2), "is_active")
            | self.drawn((None, -1, 0, 5), "number_of_files", "file_size", "row_count")
            | self.drawn(DAYS[:2], "created_datetime")
            | self.drawn(
                (None, DAYS[0], DAYS[1], grace_period_cutoff), "modified_datetime"
            )
            for status_id in range(-5, 200)
        ]

    def ad_unit_deals(self) -> list[dict]:
        def make_tier() -> dict:
            shares = (None, -1, 0, 3333, 7000, 10_000, 10_001)
            return self.drawn(COUNTS, "min_impressions") | self.drawn(
                shares, "share_bps"
            )

        days = (*[None] * len(DAYS), *[day.date() for day in DAYS])
        return self.with_repeats(
            [
                {
                    "deal_id": n,
                    "tiers": [make_tier() for _ in range(n % 7)] if n % 11 else None,
                }
                | self.drawn(IDS, "platform_id", "ad_unit_nk")
                | self.drawn((1, 2, 3), "version_no")
                | self.drawn(
                    (None, "FIXED", " variable", *["VARIABLE"] * 4), "deal_type"
                )
                | self.drawn(days, "valid_from", "valid_to")
                for n in range(200)
            ]
        )

    def job_logs(self) -> list[dict]:
        log_names = (
            "a.log",
            "_b é+%.log",
            "c=[1]:/d.log",
            ".hidden.log",
            "a.log.1",
            "",
        )
        return [
            {"log_name": name, "line_no": line_no, "line_text": self._log_line()}
            for name in log_names
            for line_no in self.random.sample(range(1, 300_000), 70)
        ]

    def _log_line(self) -> str:
        value = self.pick([text for text in TIME_TEXTS[1:] if "\n" not in text])
        action = self.pick(("Set", "Set", "Forced", "set"))
        name = self.pick(("x", "x", "é", "a b"))
        template = self.pick(
            (*LOG_LINES, *[f"{{}} INFO: {action} mark {name} to {value}"] * 8)
        )
        return template.format("[2024-10-01 25:00:00]")


def write_edge_case_inputs(
    folder: Path, seed: int = 0, empty_tables: Sequence[str] = ()
) -> str:
    """Write all input tables to ``folder``, with no rows for those listed in ``empty_tables``."""
    inputs = EdgeCaseInputs(seed)
    for name, schema in INPUT_SCHEMAS.items():
        records = [] if name in empty_tables else getattr(inputs, name)()
        shuffled = inputs.random.sample(records, len(records))
        table = pa.Table.from_pylist(shuffled, to_arrow_schema(as_schema(schema)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
