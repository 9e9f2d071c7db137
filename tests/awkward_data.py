"""Generate a synthetic data directory covering the edge cases that the tables allow.

Values are deliberately corrupted, any optional column may be null, and timestamps tie and fall on period, midnight and
DST boundaries. Keys are skewed: one transfer, one sender and one lane each account for about a third of their table.
"""

import random
from datetime import date, datetime, timedelta

from lanewise.schema import LABEL_COLUMNS, STAGE_TIME_COLUMNS, STATUS_ORDER
from lanewise.sources import tables
from tests.support import make_fact, write_table

START = datetime(2026, 1, 10)
COUNTRIES = (
    "North",
    "South",
    "Côte, Est",
    "north",
    "unknown",
    "\U0001d538land",
    "\uff21land",
)
METHODS = ("bank_transfer", "cash_pickup", "mobile_wallet", "CASH_PICKUP", "unknown")
STATUSES = (
    *STATUS_ORDER,
    "completed",
    "completed",
    "completed",
    "failed",
    "on_hold",
    "Completed",
)
BAD_LABELS = (
    None,
    "",
    "NA",
    " NA ",
    " nan ",
    "NAN",
    "\u3000",
    "\tNorth\xa0",
    " None",
    "Null",
)
BAD_AMOUNTS = (
    None,
    "",
    "N/A",
    "1,250.00",
    "$75",
    "12f",
    "inf",
    "1e999",
    "-5",
    "0",
    "-0",
    " 1e2 ",
    "+.5",
    "2e6",
)
BAD_TIMES = (
    None,
    "NULL",
    "pending",
    "2026-02-30",
    "2026-3-1",
    "2026-03-01 24:00:00",
    "2026-03-01 10:00",
    "2026-03-01 10:00:00.1234567",
    "2026-03-01T10:00:00.5+05:30",
    "2026-03-08 02:30:00",
    "2026-03-01",
    "1970-01-01",
)
BAD_IDS = (None, "", "nan", "  ", " T1", "t1", "007", "7")


def write_data_dir(data_dir):
    """Write all tables and return the directory path."""
    rng = random.Random(7)
    facts = [_generate_fact(rng, index) for index in range(1500)]
    write_table(data_dir, tables.FACTS, facts)
    write_table(data_dir, tables.EVENTS, _generate_log(rng, 1200, days=20, known=[]))
    write_table(
        data_dir, tables.UPDATES, _generate_log(rng, 400, days=5, known=facts[:80])
    )
    write_table(data_dir, tables.LEGACY_FACTS, _generate_legacy_facts(rng))
    write_table(data_dir, tables.UPLOADS, _generate_uploads(rng))
    write_table(data_dir, tables.CATALOG, _generate_catalog(rng))
    write_table(data_dir, tables.SELECTIONS, _generate_selections())
    return str(data_dir)


def _generate_stage_times(rng, start_time):
    timestamps = [start_time]
    for _ in STAGE_TIME_COLUMNS[1:]:
        timestamps.append(
            timestamps[-1]
            + timedelta(hours=rng.choice((0, 0.5, 1, 1, 6, 24, 50.25, -2)))
        )
    return dict(zip(STAGE_TIME_COLUMNS, timestamps))


def _generate_fact(rng, index):
    in_hot_lane = rng.random() < 1 / 3
    send_country, receive_country = (
        ("North", "South")
        if in_hot_lane
        else (rng.choice(COUNTRIES), rng.choice(COUNTRIES[:2]))
    )
    initiated_at = START + timedelta(
        days=rng.randrange(70), minutes=rng.choice((0, 0, 30, 60, 91, 150, 1439))
    )
    if rng.random() < 0.005:
        initiated_at = datetime(1970, 1, 1)
    amount = (
        rng.randrange(
            1000, 40_000 if initiated_at < START + timedelta(days=40) else 30_000
        )
        / 100
    )
    amount = (
        rng.choice((-5.0, 0.0, 50.0, 500.0, 2500.0, 1e6, 2e6))
        if rng.random() < 0.03
        else amount
    )
    row = make_fact(
        f"S{index}",
        amount,
        rng.choice(STATUSES),
        initiated_at,
        **_generate_stage_times(rng, max(initiated_at, START)),
    )
    row.update(
        initiated_at=initiated_at,
        send_country=send_country,
        receive_country=receive_country,
        corridor=f"{send_country} -> {receive_country}",
        payout_method="cash_pickup" if in_hot_lane else rng.choice(METHODS),
        delivery_speed_label=rng.choice(
            ("instant", "instant", "1-3 days", "INSTANT", "unknown")
        ),
        sender_id=1 if rng.random() < 1 / 3 else rng.randrange(2, 150),
        memo=rng.choice((None, ' a "b", c\n d ', "NA", "送金")),
        timestamps_consistent=rng.random() < 0.9,
        time_to_completion_hours=rng.choice(
            (None, -1.0, 0.0, 1.0, 6.0, 490_000.0, rng.random() * 90)
        ),
        lifecycle_stage=rng.choice(
            (row["lifecycle_stage"], "failed_in_transit", "failed_authorized")
        ),
    )
    nullable_columns = (
        *LABEL_COLUMNS,
        *STAGE_TIME_COLUMNS,
        "amount_usd",
        "sender_id",
        "initiated_date",
    )
    return row | {name: None for name in nullable_columns if rng.random() < 0.03}


def _generate_cells(rng, transaction_id, initiated_at):
    cells = {
        "transaction_id": (
            rng.choice(BAD_IDS) if rng.random() < 0.05 else transaction_id
        ),
        "send_country": rng.choice(("North", "North", "North", "Côte, Est")),
        "receive_country": "South",
        "currency_pair": "AAA->BBB",
        "payout_method": rng.choice(METHODS[:2]),
        "delivery_speed_label": "instant",
        "amount_usd": rng.choice(("100", "100.0", "0.01", "1000000", "37.25")),
        "status": rng.choice(STATUSES),
        **{
            name: str(timestamp)
            for name, timestamp in _generate_stage_times(rng, initiated_at).items()
        },
    }
    bad_values_by_column = {"amount_usd": BAD_AMOUNTS} | dict.fromkeys(
        STAGE_TIME_COLUMNS, BAD_TIMES
    )
    cells.update(
        {
            name: rng.choice(bad_values)
            for name, bad_values in bad_values_by_column.items()
            if rng.random() < 0.2
        }
    )
    return cells | {
        name: rng.choice(BAD_LABELS) for name in LABEL_COLUMNS if rng.random() < 0.05
    }


def _generate_log(rng, num_events, days, known):
    rows = []
    for seq in rng.sample(range(10 * num_events), num_events):
        received_at = datetime(2026, 3, 5) + timedelta(
            minutes=30 * rng.randrange(days * 48)
        )
        transaction_id = (
            "RETRY" if rng.random() < 1 / 3 else f"T{rng.randrange(num_events // 5)}"
        )
        initiated_at = received_at.replace(hour=0, minute=0) - timedelta(
            days=rng.choice((0, 1, 2, 3, 35))
        )
        if known and rng.random() < 0.5:
            existing_fact = rng.choice(known)
            transaction_id = existing_fact["transaction_id"]
            initiated_at = (existing_fact["initiated_at"] or initiated_at) + timedelta(
                days=rng.choice((0, 0, 1, -1))
            )
        is_resend = rows and rng.random() < 0.1
        cells = (
            rng.choice(rows)
            if is_resend
            else _generate_cells(rng, transaction_id, initiated_at)
        )
        sender_id = rng.choice((None, 1, rng.randrange(200)))
        rows.append(
            cells
            | {"event_seq": seq, "received_at": received_at, "sender_id": sender_id}
        )
    rows += rng.choices(rows, k=num_events // 10)
    rng.shuffle(rows)
    return rows


def _generate_legacy_facts(rng):
    rows = [
        _generate_cells(
            rng, f"L{index}", datetime(2025, rng.choice((8, 10, 11, 12)), 1)
        )
        | {
            "corridor": rng.choice(
                ("North -> South", "South -> North", " North -> South", "NA", None)
            ),
            "is_completed": rng.choice(
                ("True", "True", "TRUE", " True", "False", None)
            ),
            "is_failed": rng.choice(("true", "False", "1")),
            "initiated_date": rng.choice(
                ("2025-10-01", "2025-02-30", "2025-10-01 00:00:00", "NaT", None)
            ),
        }
        for index in range(200)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_uploads(rng):
    def format_csv_field(cell):
        cell = cell or ""
        return (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set(',\n"') or rng.random() < 0.1
            else cell
        )

    contents = [None, "", "\n\r\n", "\ufeff"]
    for _ in range(120):
        rows = [
            _generate_cells(rng, f"U{rng.randrange(60)}", START)
            | {"memo": rng.choice(("", 'a "b",\r\n\nc', "NA"))}
            for _ in range(rng.randrange(1, 8))
        ]
        header = rng.sample(list(rows[0]), k=len(rows[0]) - (rng.random() < 0.2))
        records = [
            header,
            *([row[name] for name in header] for row in rows[rng.random() < 0.3 :]),
        ]
        text = rng.choice(("\n", "\r\n", "\n\n")).join(
            ",".join(map(format_csv_field, record)) for record in records
        )
        if rng.random() < 0.5:
            pos = rng.randrange(len(text))
            text = text[:pos] + rng.choice(('"', ',"', ",", "\n", "\r")) + text[pos:]
        contents.append(rng.choice(("", "\ufeff")) + text + rng.choice(("", "\n")))
    return [
        {"file_id": file_id, "file_name": "desk.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]


def _generate_catalog(rng):
    lanes = [
        (f"{send_country} -> South", method)
        for send_country in ("North", "South", "Nowhere")
        for method in METHODS[:3]
    ]
    return [
        {
            "lane_id": lane_id,
            "corridor": corridor,
            "payout_method": method,
            "promised_hours": hours,
        }
        for lane_id, (corridor, method) in enumerate(lanes)
        for hours in [rng.choice((None, 1.0, 6.0))]
    ]


def _generate_selections():
    selections = [
        {},
        {"corridors": [], "payout_methods": [], "statuses": []},
        {
            "corridors": [
                "North -> South",
                "North -> South",
                None,
                "north -> North",
                "Nowhere",
            ]
        },
        {"corridors": [None]},
        {"payout_methods": ["cash_pickup", None], "statuses": ["completed", "failed"]},
        {"statuses": ["failed"]},
        {
            "start_date": date(2026, 1, 12),
            "end_date": date(2026, 3, 8),
            "min_amount": 50.0,
            "max_amount": 500.0,
        },
        {"start_date": date(2026, 3, 1), "min_amount": 200.0},
        {"end_date": date(2026, 1, 1), "max_amount": 100.0},
        {"start_date": date(2026, 3, 1), "end_date": date(2026, 2, 1)},
        {"start_date": date(2026, 3, 1), "end_date": date(2026, 3, 1)},
        {"min_amount": 900.0, "max_amount": 20.0},
    ]
    return [
        {"filter_id": filter_id, **selection}
        for filter_id, selection in enumerate(selections, start=1)
    ]
