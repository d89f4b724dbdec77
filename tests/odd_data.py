"""Generators for small edge-case datasets. All values are synthetic, and many are deliberately malformed.

Values are drawn from short lists so that duplicates, ties and boundary values are common. The data is
skewed: one id, one email address and one timestamp each account for a large share of the rows.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from funnelmill.tables import RAW_FUNNEL, RAW_TARGETS

# Once shifted to local time, the third timestamp falls in a DST gap of the test session's time zone.
BASE_TIMESTAMPS = (
    datetime(2024, 1, 1, 3),
    datetime(2024, 1, 31, 3),
    datetime(2024, 3, 10, 5, 30),
)
HOUR_OFFSETS = [
    timedelta(hours=hours) for hours in (0, 0, 24, 72, 144, 168, 336, 504, 672, 720)
]
MICROSECOND_OFFSETS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
TIMESTAMP_FORMATS = ("{:%Y-%m-%d %H:%M:%S.%f}",) * 5 + (
    " {:%Y-%m-%dT%H:%M:%S}Z ",
    "{:%Y-%m-%d}",
    "{:%Y-%m-%d %H:%M:%S}.5-03:30 ",
    "{:%Y-%m-%dT%H:%M:%S}+14:00",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-02-30",
    "2024-02-10 24:00:00",
    "2024-02-10 12:00",
    "10/02/2024",
    "2024-02-10\n",
)
FLAGS = (
    "0",
    "0",
    "0",
    "1",
    "1",
    None,
    "",
    " TRUE ",
    "False",
    "0.0",
    "-0",
    "0.5",
    "no",
    "1e0",
)

# The last two values sort differently by code point than by UTF-16 code unit.
CAMPAIGNS = (
    None,
    "",
    "None",
    "spring",
    "Spring",
    "spring ",
    'a,"b"\nc',
    "～",
    "\U0001f600",
)
CHOICES = {
    "account": (None, "North", "North", "North", "South", "north "),
    "channel": (None, "Email", "Email", "Email", "Social", "email"),
    "campaign": CAMPAIGNS,
    "identifier": (None, "form", "NA", "back\\slash", "two\r\nlines", "x" * 5000),
    "icp": ("A", "A", "A", "B", "D", None, "", "a", "AB"),
    "lead_type": (
        "HR",
        "HR",
        "hr",
        None,
        "Newsletter signup",
        "Newsletter reply",
        "\U0001f381" * 11,
    ),
    "lead_channel": ("Email", None),
    "country": ("BR", "BR", None, "", " São, Tomé "),
    "qty": ("1", "7.0", "7.5", " +3 ", "-2", "2147483648", "1,000", None),
}


def _random_timestamp(rng: Random, valid_only: bool = False) -> str | None:
    if not valid_only and rng.random() < 0.1:
        return rng.choice(INVALID_TIMESTAMPS)
    if rng.random() < 0.25:
        return rng.choice(["2024-01-31 03:00:00"] * 9 + ["1970-01-01 00:00:00"])
    timestamp = (
        rng.choice(BASE_TIMESTAMPS)
        + rng.choice(HOUR_OFFSETS)
        + rng.choice(MICROSECOND_OFFSETS)
    )
    return rng.choice(TIMESTAMP_FORMATS).format(timestamp)


def _random_value(rng: Random, column: str) -> str | None:
    if column.endswith("_date"):
        return _random_timestamp(rng)
    if column.endswith("_month"):
        return rng.choice(
            (
                "2024-01-01",
                "1/2/2024",
                " 13/01/2024 ",
                "01/13/2024",
                "1/1/24",
                _random_timestamp(rng),
            )
        )
    return rng.choice(
        next(
            (values for prefix, values in CHOICES.items() if column.startswith(prefix)),
            FLAGS,
        )
    )


def random_funnel_row(rng: Random, num_ids: int) -> dict:
    """Generate a raw funnel row whose id is drawn from roughly ``num_ids`` distinct values."""
    email = f"p{rng.randrange(60)}@example.test"
    emails = [email, f" {email.upper()}", "joão@qa.test", "JOÃO@QA.TEST", None, "", " "]
    return {column: _random_value(rng, column) for column in RAW_FUNNEL.columns} | {
        "id": rng.choices(
            [f"id{rng.randrange(num_ids)}", "stuck", None, "", " "], [70, 24, 2, 2, 2]
        )[0],
        "email": rng.choices(emails, [50, 10, 24, 10, 2, 2, 2])[0],
    }


def _random_target_row(rng: Random) -> dict:
    return {
        "conta": rng.choice(("North", "North", "South", "West", None, "")),
        "canal_mkt": rng.choice(("Email", "Email", "Email", "Social", None)),
        "etapa": rng.choice(("LEAD", "LEAD", "MQL", "SAL", "WON", None)),
        "perfil": rng.choice(("A", "A", "B", "a", None)),
        "mes": rng.choice(("1", "1", "2", "2.0", "03", "123", "0", "-1", None)),
        "meta": rng.choice(("1", "2", "3", "3.0", "0", "-2", "2.5", "many", None)),
        "data": rng.choice(
            ("01/01/2024", "01/02/2024", "28/02/2024", "2023-12-01", "soon", None)
        ),
    }


def csv_line(values: list[str | None], line_end: str = "") -> str:
    """Serialize ``values`` as a CSV record without a trailing line feed."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(values)
    return buffer.getvalue().removesuffix("\r\n") + line_end


def _make_archive_record(
    rng: Random, row: dict, columns: list[str], line_end: str, keep: int
) -> dict:
    values = [row.get(column, "extra") for column in columns]
    values = rng.choices([values, values[:keep], [*values, ""], []], [85, 5, 5, 5])[0]
    return {
        "csv_header": csv_line(columns, line_end),
        "csv_record": csv_line(values, rng.choice((line_end, ""))),
    }


def _make_funnel_archive(rng: Random) -> list[dict]:
    """Generate four exports. By date, the first and last pass the data contract, the second fails it and the third has no leads."""
    columns = RAW_FUNNEL.columns
    reordered = columns[20::-1] + columns[21:]
    layouts = [
        (columns, ""),
        (columns, "\r"),
        (["ID", "seq", *columns[:30]], ""),
        (reordered, "\r"),
    ]
    raw_rows = [random_funnel_row(rng, 50) for _ in range(90)]
    valid_rows = [
        row
        | {
            "last_touch_date": _random_timestamp(rng, True),
            "icp_score": "A",
            "email": "a@b.test",
        }
        for row in raw_rows
    ]
    records = [
        {
            "export_date": date(2024, 4, 3),
            "file_no": 1,
            "csv_header": "id",
            "csv_record": "",
        }
    ]
    for day, rows in ((1, valid_rows), (2, raw_rows), (5, valid_rows)):
        for row in rng.sample(rows, 70):
            file_metadata = {
                "export_date": date(2024, 4, day),
                "file_no": rng.choice((-1, 2, 10)),
            }
            records.append(
                file_metadata
                | _make_archive_record(rng, row, *rng.choice(layouts), keep=26)
            )
    return records


def _assign_random_seq(rng: Random, rows: list[dict]) -> list[dict]:
    """Assign unique ``seq`` values that are non-contiguous, out of row order and sometimes negative."""
    return [
        row | {"seq": seq}
        for row, seq in zip(rows, rng.sample(range(-500, 5000), len(rows)))
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every dataset, keyed by dataset name."""
    rng = Random(seed)
    targets = [_random_target_row(rng) for _ in range(300)]
    targets += targets[:20]
    updates = [
        random_funnel_row(rng, 700)
        | {"export_date": date(2024, 4, rng.choice((2, 3, 9)))}
        for _ in range(200)
    ]
    updates.append(
        random_funnel_row(rng, 700) | {"export_date": date(2024, 4, 4), "id": None}
    )
    valid_update = {
        "export_date": date(2024, 4, 5),
        "id": "id1",
        "email": "",
        "last_touch_date": "2024-04-06",
    }
    return {
        "funnel_raw": _assign_random_seq(
            rng, [random_funnel_row(rng, 600) for _ in range(800)]
        ),
        "funnel_updates": _assign_random_seq(rng, [*updates, valid_update]),
        "funnel_csv": _assign_random_seq(rng, _make_funnel_archive(rng)),
        "metas_raw": targets,
        "metas_csv": _assign_random_seq(
            rng,
            [
                _make_archive_record(rng, row, RAW_TARGETS.columns, "\r", keep=6)
                for row in targets
            ],
        ),
    }
